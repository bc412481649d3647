"""Token counting with a persistent cache to avoid tokenizing the same text twice."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.llm.documents import prepare_corpus
from assayframe.llm.tasks import MEGABYTE, ColumnBatch, map_chunks
from assayframe.llm.tokenizer import Tokenizer
from assayframe.operators.partitioning import lookup_join
from assayframe.sources import storage
from assayframe.sources.parquet import parquet_scan
from assayframe.sources.scratch import create_literal_df, materialize

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_path: str) -> DataFrame:
    """Count each text's tokens, excluding any special tokens a tokenizer would add.

    The cache is an append-only Parquet table keyed by tokenizer version digest and content digest.
    Cache misses are deduplicated, tokenized and appended. Duplicate entries from retried or
    concurrent jobs are harmless. Null texts are treated as empty. No other normalisation is
    applied, since it could change the counts.

    Returns `doc_id`, `n_bytes` (in UTF-8) and `n_tokens`. Rows with a null `doc_id` are dropped,
    and the rest are deduplicated by `doc_id`.
    """
    spark = docs.sparkSession
    corpus = prepare_corpus(docs)
    partition_path = f"{cache_path}/tokenizer_digest={tokenizer.version}"
    digests = corpus.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.unhex(F.sha2("text", 256)).alias("content_digest"),
    )
    digests = materialize(digests, "content-digests")

    distinct_digests = digests.groupBy("content_digest").agg(
        F.min("doc_id").alias("doc_id")
    )
    cache_misses = distinct_digests.join(
        _read_cached_counts(spark, partition_path), "content_digest", "left_anti"
    )
    cache_misses = materialize(cache_misses, "cache-misses")
    if not cache_misses.isEmpty():
        _encode(corpus.join(cache_misses, "doc_id"), tokenizer).write.mode(
            "append"
        ).parquet(partition_path)

    counts = _read_cached_counts(spark, partition_path)
    docs_with_counts = lookup_join(
        digests, counts, "content_digest", "left", ["doc_id"]
    )
    return docs_with_counts.select("doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    if not storage.exists(spark, partition_path):
        return create_literal_df(spark, [], _CACHE_SCHEMA)
    entries = parquet_scan(spark, partition_path, _CACHE_SCHEMA)
    return entries.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))


def _encode(cache_misses: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_chunk_tokens(chunk: pa.RecordBatch) -> ColumnBatch:
        _, offsets = tokenizer.encode(chunk["text"])
        return {"content_digest": chunk["content_digest"], "n_tokens": np.diff(offsets)}

    return map_chunks(
        cache_misses.select("content_digest", "text"),
        count_chunk_tokens,
        _CACHE_SCHEMA,
        4 * MEGABYTE,
    )
