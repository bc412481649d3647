"""Storage for token ids as Parquet list columns, optimised for selective reads.

    <path>/tokens/   doc_id, shard, shard_start, n_tokens, ids; one file per shard
    <path>/shards/   shard, first_doc_id, last_doc_id, n_documents, n_tokens, start; written last

Shards are range-partitioned and sorted by `doc_id`, so row group statistics and page indexes let
a filter on `doc_id` skip all but a few pages. The other columns can be read without scanning the
token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayframe.llm.documents import prepare_corpus
from assayframe.llm.tasks import MEGABYTE, BatchIterator, ColumnBatch, map_stream
from assayframe.llm.tokenizer import Tokenizer
from assayframe.operators.partitioning import lookup_join, get_shuffle_partitions
from assayframe.sources.parquet import parquet_scan, parquet_sink

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"
)
_ENCODINGS = ("dictionary", "delta")


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, row group and page settings. A page is the smallest unit a reader decodes."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * MEGABYTE
    page_bytes: int = MEGABYTE // 4
    page_rows: int = 128

    def options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. Integer columns without a dictionary are delta-encoded."""
        if self.encoding not in _ENCODINGS:
            raise ValueError(
                f"encoding must be one of {_ENCODINGS}, not {self.encoding!r}"
            )
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 2 * MEGABYTE,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    path: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
) -> None:
    """Tokenize each document, append `end_id`, and write a new token store. `path` must be unused.

    Null or empty texts produce only `end_id`. Rows with a null `doc_id` are dropped, and the rest
    are deduplicated by `doc_id`. Writes at most `shards` files, by default one per shuffle partition.
    """

    def tokenize_partition(chunks: BatchIterator) -> Iterator[ColumnBatch]:
        tokens_written = 0
        for chunk in chunks:
            ids, offsets = tokenizer.encode(chunk["text"], end_id)
            yield {
                "doc_id": chunk["doc_id"],
                "shard": chunk["shard"],
                "shard_start": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            }
            tokens_written += len(ids)

    sorted_docs = (
        prepare_corpus(docs)
        .repartitionByRange(shards or get_shuffle_partitions(docs), "doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("shard", F.spark_partition_id())
    )
    tokens = map_stream(sorted_docs, tokenize_partition, _TOKENS_SCHEMA, 4 * MEGABYTE)
    tokens.write.options(**layout.options()).parquet(f"{path}/tokens")

    shard_index = (
        parquet_scan(docs.sparkSession, f"{path}/tokens", _TOKENS_SCHEMA)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    # The index has only one row per file, so an unpartitioned window is safe.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    parquet_sink(
        shard_index.withColumn("start", start_offset), f"{path}/shards", replace=False
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Supports predicate pushdown on `doc_id` and column pruning. A partially written store has no
    shard index and cannot be read.
    """
    shard_offsets = parquet_scan(spark, f"{path}/shards").select("shard", "start")
    tokens = parquet_scan(spark, f"{path}/tokens", _TOKENS_SCHEMA)
    return lookup_join(tokens, shard_offsets, "shard", spread_by=["doc_id"]).select(
        "doc_id",
        (F.col("start") + F.col("shard_start")).alias("start"),
        "n_tokens",
        "ids",
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token ids at global offsets [`start`, `end`) as `doc_id`, `start` and `ids`.

    Uses the shard index to limit the scan to documents that could overlap the range.
    """
    end_offset = F.col("start") + F.col("n_tokens")
    overlaps = (F.col("start") < end) & (end_offset > start) & F.lit(start < end)
    shards = parquet_scan(spark, f"{path}/shards").filter(overlaps)
    first_doc_id, last_doc_id = shards.agg(
        F.min("first_doc_id"), F.max("last_doc_id")
    ).first()
    documents = read_tokens(spark, path).filter(
        F.col("doc_id").between(first_doc_id, last_doc_id) & overlaps
    )
    slice_start = F.greatest("start", F.lit(start))
    offset_in_doc = slice_start - F.col("start")
    length = F.least(end_offset, F.lit(end)) - slice_start
    ids = F.slice("ids", offset_in_doc.cast("int") + 1, length.cast("int"))
    return documents.select("doc_id", slice_start.alias("start"), ids.alias("ids"))
