"""N-gram extraction and exact n-gram counts over a corpus.

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with one end token.
N-grams are represented by 64-bit fingerprints.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.llm import arrays
from assayframe.llm.tasks import (
    MEGABYTE,
    BatchIterator,
    ColumnBatch,
    groups,
    map_chunks,
    map_stream,
)
from assayframe.llm.words import RollingHash, split_words
from assayframe.operators.partitioning import get_shuffle_partitions

_END_TOKEN_HASH = 0x5BD1E9955BD1E995
_TEXT_BYTES_PER_SHARD = 8 * MEGABYTE
_SHARDS_PER_PARTITION = 8


class NGrams:
    """The n-grams of orders 1 to `order` ending at each token in a batch of texts.

    Tokens are concatenated into one stream, where each end token doubles as the next text's start
    token. Position 0 holds the first text's start token. `keys[n - 1]` holds the n-gram
    fingerprints, and `places[n - 1]` holds their end positions.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(pc.ascii_lower(texts))
        rolling_hash = RollingHash(
            np.insert(words.fingerprints(), words.bounds, _END_TOKEN_HASH)
        )
        self.n_tokens = words.counts + 1
        text_starts = arrays.counts_to_offsets(self.n_tokens)[:-1]
        self.places, self.keys = [], []
        for n in range(1, order + 1):
            n_skipped = max(n - 2, 0)
            positions = arrays.ranges(
                text_starts + 1 + n_skipped, (self.n_tokens - n_skipped).clip(min=0)
            )
            self.places.append(positions)
            self.keys.append(rolling_hash.fingerprints(positions - n + 1, n))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token values of each text."""
        return np.add.reduceat(values, arrays.counts_to_offsets(self.n_tokens)[:-1])


def count_text_bytes(corpus: DataFrame) -> int:
    """Return the total text size in bytes, which bounds the token count."""
    return corpus.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0


def estimate_shard_count(corpus: DataFrame) -> int:
    """Choose a shard count that fits each shard in task memory and balances load across tasks."""
    shards_by_size = count_text_bytes(corpus) // _TEXT_BYTES_PER_SHARD
    return max(shards_by_size, _SHARDS_PER_PARTITION * get_shuffle_partitions(corpus))


def split_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Partition sorted keys by shard, returning the shard ids and their offsets into `keys`."""
    shard_ids = arrays.hash_to_bucket(keys, n_shards)
    offsets = arrays.find_run_offsets(shard_ids)
    return shard_ids[offsets[:-1]], offsets


def count_ngrams(
    corpus: DataFrame,
    order: int,
    n_shards: int,
    finalize_shard: Callable[[int, np.ndarray, np.ndarray], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Count all n-grams and return `finalize_shard(shard, keys, counts)` for each shard.

    Counts are pre-aggregated per chunk before the shuffle, so frequent n-grams do not cause skew.
    """

    def count_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        keys = np.concatenate(NGrams(chunk["text"], order).keys)
        keys, counts = np.unique(keys, return_counts=True)
        shard_ids, offsets = split_by_shard(keys, n_shards)
        return {
            "shard": shard_ids,
            "keys": arrays.to_binary(keys, offsets),
            "counts": arrays.to_binary(counts.astype(np.uint32), offsets),
        }

    def merge_counts(chunks: BatchIterator) -> Iterator[ColumnBatch]:
        for (shard,), batches in groupby(groups(chunks, "shard"), itemgetter(0)):
            keys = np.zeros(0, np.uint64)
            counts = np.zeros(0, np.int64)
            for _, batch in batches:
                batch_keys, _ = arrays.from_binary(batch["keys"], np.uint64)
                batch_counts, _ = arrays.from_binary(batch["counts"], np.uint32)
                codes, keys = arrays.factorize(np.concatenate([keys, batch_keys]))
                counts = np.bincount(
                    codes, np.concatenate([counts, batch_counts])
                ).astype(np.int64)
            yield finalize_shard(shard, keys, counts)

    partial_counts = map_chunks(
        corpus, count_chunk, "shard int, keys binary, counts binary", 4 * MEGABYTE
    )
    sorted_counts = partial_counts.repartition(
        get_shuffle_partitions(corpus), "shard"
    ).sortWithinPartitions("shard")
    return map_stream(sorted_counts, merge_counts, schema, 4 * MEGABYTE, weigh="keys")
