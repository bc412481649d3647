"""Fixed-size frequency sketch for distinguishing common word n-grams from rare ones."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.llm.arrays import hash_to_bucket
from assayframe.llm.tasks import MEGABYTE, ColumnBatch, map_chunks

_NUM_SLOTS = 2**21
_NUM_FREQUENT_SLOTS = 2**17
_MIN_COUNT_PER_CHUNK = 4


@dataclass(frozen=True)
class FrequencySketch:
    """Total n-gram count of a corpus, and a frequency level from 0 (rare) to 15 per hash slot.

    Operators partition work by rare n-grams so that boilerplate does not create hot keys. An
    inaccurate level can cause skew but never affects correctness.
    """

    total: int
    levels: np.ndarray

    def rarest_first(
        self, fingerprints: np.ndarray, tiebreaker: np.ndarray
    ) -> np.ndarray:
        """Return sort keys that order n-grams by level, then by the top 60 bits of `tiebreaker`."""
        return (
            self.levels[hash_to_bucket(fingerprints, _NUM_SLOTS)].astype(np.uint64)
            << 60
        ) | (tiebreaker >> 4)


def build_frequency_sketch(
    corpus: DataFrame, fingerprint_fn: Callable[[pa.Array], np.ndarray]
) -> FrequencySketch:
    """Build a corpus-wide sketch from the n-grams that repeat within chunks of a few megabytes."""

    def count_frequent_ngrams(chunk: pa.RecordBatch) -> ColumnBatch:
        fingerprints, counts = np.unique(
            fingerprint_fn(chunk["text"]), return_counts=True
        )
        is_frequent = counts >= _MIN_COUNT_PER_CHUNK
        # An extra slot past the end of the table stores the total count.
        return {
            "slot": np.append(
                hash_to_bucket(fingerprints[is_frequent], _NUM_SLOTS), _NUM_SLOTS
            ),
            "count": np.append(counts[is_frequent], counts.sum()),
        }

    partial_counts = map_chunks(
        corpus.select("text"),
        count_frequent_ngrams,
        "slot int, count bigint",
        4 * MEGABYTE,
    )
    slot_totals = (
        partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_NUM_SLOTS + 1, np.int64)
    counts[slot_totals["slot"].to_numpy()] = slot_totals["count"].to_numpy()
    baseline = max(
        np.partition(counts[:-1], -_NUM_FREQUENT_SLOTS)[-_NUM_FREQUENT_SLOTS], 1
    )
    levels = np.ceil(np.log2(counts[:-1].clip(min=baseline) / baseline)).clip(max=15)
    return FrequencySketch(int(counts[-1]), levels.astype(np.uint8))
