"""Substring deduplication with a count-min sketch (Cormode and Muthukrishnan) as a prefilter.

1. Build a sparse sketch of the word windows in each chunk of a partition, then sum the sketches.
   The merged counters estimate each window's frequency and never underestimate it.
2. Shuffle the text of candidate duplicate windows only, and group them by exact word comparison.

The merged sketch grows with the corpus, so it is sharded and never collected on one node. Each
window's shard key is its *anchor*, the rarest short n-gram it contains. Identical windows have the
same anchor, and adjacent windows usually do too, so they are shuffled together as a single run.
Each chunk emits a distinct window only once, so heavily duplicated passages do not create hot keys.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.llm import arrays
from assayframe.llm.documents import prepare_corpus
from assayframe.llm.frequent import FrequencySketch, build_frequency_sketch
from assayframe.llm.tasks import (
    MEGABYTE,
    BatchIterator,
    ColumnBatch,
    groups,
    map_chunks,
    map_stream,
)
from assayframe.llm.words import RollingHash, Words, split_words
from assayframe.operators.partitioning import get_shuffle_partitions
from assayframe.sources.scratch import materialize

_ANCHOR_WORDS = 5
_WINDOWS_PER_SHARD = 200_000
_SHARDS_PER_PARTITION = 16

# One odd multiplier per row of the sketch.
_ROW_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)

# A run is `count` consecutive windows starting at word `first`. Within a chunk, `weight` is 1 for
# unique windows, 2 for the first of several copies, and 0 for later copies, which need no check.
_RUNS_SCHEMA = (
    "route bigint, doc_id bigint, first int, count int, weight tinyint, payload binary"
)
_SPANS_SCHEMA = "doc_id bigint, first int, count int"
_CLEANED_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word: int, n_words: int>>"
)
_ADD, _ESTIMATE = 0, 1


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, counters_per_window: float = 8
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within a document. Returns `doc_id`, `text` (the
    remaining words joined by spaces), `n_words`, `n_removed` and the `removed` word spans. Null
    texts have no words, and texts shorter than a window keep all their words. Rows with a null
    `doc_id` are dropped, and the rest are deduplicated by `doc_id`. Lowering `counters_per_window`
    sends more candidates to exact verification but does not change the result.
    """
    corpus = prepare_corpus(docs)
    frequency_sketch = corpus.sparkSession.sparkContext.broadcast(
        build_frequency_sketch(
            corpus, partial(_compute_anchor_fingerprints, window=window)
        )
    )
    candidates = _estimate_repeats(
        corpus, window, frequency_sketch, counters_per_window
    )
    candidates = materialize(_collect_spans_by_document(candidates), "suspect-windows")
    repeated_spans = _confirm_repeats(
        corpus.join(candidates, "doc_id"), window, frequency_sketch
    )
    docs_with_spans = corpus.join(
        _collect_spans_by_document(repeated_spans), "doc_id", "left"
    )
    return map_chunks(
        docs_with_spans, partial(_remove_spans, window=window), _CLEANED_SCHEMA
    )


def _estimate_repeats(
    corpus: DataFrame,
    window: int,
    frequency_sketch: Broadcast,
    counters_per_window: float,
) -> DataFrame:
    """Return the spans of windows with an estimated count of at least 2 in the merged sketch."""
    num_windows = frequency_sketch.value.total
    num_shards = max(
        num_windows // _WINDOWS_PER_SHARD,
        _SHARDS_PER_PARTITION * get_shuffle_partitions(corpus),
    )
    width = int(counters_per_window * num_windows / num_shards) + 1

    def sketch_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        words = split_words(chunk["text"])
        rolling_hash = RollingHash(words.fingerprints())
        window_starts = words.windows(window)
        fingerprints = rolling_hash.fingerprints(window_starts, window)
        weights = _compute_window_weights(_find_first_occurrences(fingerprints))
        anchors = _select_anchors(words, rolling_hash, window, frequency_sketch.value)[
            window_starts
        ]
        runs, _ = _build_runs(chunk, words, window_starts, anchors, weights)
        payload_offsets = arrays.counts_to_offsets(runs["count"] * (runs["weight"] > 0))
        keys = fingerprints[weights > 0].astype(np.uint32)
        return runs | {"payload": arrays.to_binary(keys, payload_offsets)}

    # Each shard's runs are read twice: to update the counters, then to query them. Spark's sort
    # buffers the runs between phases, so a task only holds one shard's counters in memory.
    sharded_runs = (
        _map_to_runs(corpus, sketch_chunk)
        .withColumn("route", F.pmod("route", F.lit(num_shards)))
        .repartition("route")
        .withColumn("phase", F.explode(F.array(F.lit(_ADD), F.lit(_ESTIMATE))))
        .sortWithinPartitions(F.col("route") * 2 + F.col("phase"))
    )
    return map_stream(
        sharded_runs,
        partial(_merge_and_estimate, width=width),
        _SPANS_SCHEMA,
        weigh="payload",
    )


def _merge_and_estimate(chunks: BatchIterator, width: int) -> Iterator[ColumnBatch]:
    counters = np.zeros((len(_ROW_MULTIPLIERS), width), np.uint32)
    current_shard = None
    for (shard, phase), runs in groups(chunks, "route", "phase"):
        if shard != current_shard:
            counters[:], current_shard = 0, shard
        keys, offsets = arrays.from_binary(runs["payload"], np.uint32)
        hashes = arrays.mix64(keys)
        buckets_by_row = [
            arrays.hash_to_bucket(hashes * multiplier, width)
            for multiplier in _ROW_MULTIPLIERS
        ]
        if phase == _ADD:
            weights = np.repeat(
                runs["weight"].to_numpy().astype(np.uint32), np.diff(offsets)
            )
            for row, buckets in zip(counters, buckets_by_row):
                np.add.at(row, buckets, weights)
        else:
            estimates = np.minimum.reduce(
                [row[buckets] for row, buckets in zip(counters, buckets_by_row)]
            )
            yield _build_repeat_spans(runs, estimates > 1)


def _confirm_repeats(
    candidates: DataFrame, window: int, frequency_sketch: Broadcast
) -> DataFrame:
    """Return the spans of candidate windows confirmed as duplicates by exact word comparison."""

    def extract_candidate_runs(chunk: pa.RecordBatch) -> ColumnBatch:
        words = split_words(chunk["text"])
        rolling_hash = RollingHash(words.fingerprints())
        window_starts = np.flatnonzero(_build_span_mask(words, chunk["spans"], reach=0))
        weights = _compute_window_weights(
            _find_first_equal_windows(words, rolling_hash, window_starts, window)
        )
        anchors = _select_anchors(words, rolling_hash, window, frequency_sketch.value)[
            window_starts
        ]
        runs, run_starts = _build_runs(chunk, words, window_starts, anchors, weights)
        byte_starts = words.starts[run_starts]
        byte_ends = np.where(
            runs["weight"],
            words.ends[run_starts + runs["count"] + window - 2],
            byte_starts,
        )
        data = words.data.tobytes()
        return runs | {
            "payload": [
                data[start:end]
                for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
            ]
        }

    runs_by_anchor = (
        _map_to_runs(candidates, extract_candidate_runs)
        .repartition("route")
        .sortWithinPartitions("route")
    )
    return map_stream(
        runs_by_anchor,
        partial(_group_identical_windows, window=window),
        _SPANS_SCHEMA,
        weigh="payload",
    )


def _group_identical_windows(
    chunks: BatchIterator, window: int
) -> Iterator[ColumnBatch]:
    """Group identical windows and yield the spans of those that repeat.

    An anchor's runs may span chunks, so one run per distinct window of the last anchor is carried
    over to the next chunk.
    """
    carryover = []
    for chunk in chunks:
        runs = pa.concat_batches([*carryover, chunk])
        words = split_words(runs["payload"])
        window_starts = words.windows(window)
        run_indices = words.text_of(window_starts)
        first_match = _find_first_equal_windows(
            words, RollingHash(words.fingerprints()), window_starts, window
        )
        yield _build_repeat_spans(
            runs,
            np.bincount(first_match, runs["weight"].to_numpy()[run_indices])[
                first_match
            ]
            > 1,
        )
        routes = runs["route"].to_numpy()
        carryover = [
            runs.take(
                arrays.sorted_distinct(
                    run_indices[first_match[routes[run_indices] == routes[-1]]]
                )
            )
        ]


def _map_to_runs(
    docs: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatch]
) -> DataFrame:
    """Map chunks of documents to runs, sorting first to make the chunking deterministic.

    Weights and routing keys depend on chunk boundaries, so task retries must produce the same chunks.
    """
    return map_chunks(
        docs.sortWithinPartitions("doc_id"), func, _RUNS_SCHEMA, 2 * MEGABYTE
    )


def _compute_anchor_fingerprints(texts: pa.Array, window: int) -> np.ndarray:
    words = split_words(texts)
    anchor_length = min(_ANCHOR_WORDS, window)
    return RollingHash(words.fingerprints()).fingerprints(
        words.windows(anchor_length), anchor_length
    )


def _select_anchors(
    words: Words,
    rolling_hash: RollingHash,
    window: int,
    frequency_sketch: FrequencySketch,
) -> np.ndarray:
    """Return the anchor for each window position, using a sliding minimum with range doubling."""
    anchor_length = min(_ANCHOR_WORDS, window)
    fingerprints = rolling_hash.fingerprints(
        np.arange(len(words.starts) - anchor_length + 1), anchor_length
    )
    min_keys = frequency_sketch.rarest_first(fingerprints, fingerprints)
    range_size = 1
    ngrams_per_window = window - anchor_length + 1
    while range_size < ngrams_per_window:
        step = min(range_size, ngrams_per_window - range_size)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        range_size = range_size + step
    return min_keys


def _find_first_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    codes, _ = arrays.factorize(values)
    return arrays.find_run_offsets(np.maximum.accumulate(codes))[codes]


def _find_first_equal_windows(
    words: Words, rolling_hash: RollingHash, window_starts: np.ndarray, window: int
) -> np.ndarray:
    """Return the index of each window's first occurrence, comparing words to rule out hash collisions."""
    word_ids = words.exact_ids()
    fingerprints = rolling_hash.fingerprints(window_starts, window)
    first_match = np.arange(len(window_starts))
    pending = np.arange(len(window_starts))
    while len(pending):
        first_match[pending] = pending[_find_first_occurrences(fingerprints[pending])]
        pending = pending[first_match[pending] != pending]
        starts = window_starts[pending]
        match_starts = window_starts[first_match[pending]]
        differs = np.zeros(len(pending), bool)
        for offset in range(window):
            differs |= word_ids[offset:][starts] != word_ids[offset:][match_starts]
        pending = pending[differs]
    return first_match


def _compute_window_weights(first_match: np.ndarray) -> np.ndarray:
    return np.bincount(first_match, minlength=len(first_match)).clip(max=2)


def _build_runs(
    chunk: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    anchors: np.ndarray,
    weights: np.ndarray,
) -> tuple[dict, np.ndarray]:
    """Merge adjacent windows into runs. Return the runs and their first word indices in the chunk."""
    doc_indices = arrays.counts_to_row_indices(words.counts)[starts]
    offsets = arrays.find_run_offsets(
        doc_indices, starts - np.arange(len(starts)), weights, anchors * (weights > 0)
    )
    doc_indices, starts, anchors, weights = (
        values[offsets[:-1]] for values in (doc_indices, starts, anchors, weights)
    )
    doc_ids = chunk["doc_id"].to_numpy()[doc_indices]
    runs = {
        "route": arrays.mix64(np.where(weights, anchors, doc_ids.view(np.uint64))).view(
            np.int64
        ),
        "doc_id": doc_ids,
        "first": starts - words.bounds[doc_indices],
        "count": np.diff(offsets),
        "weight": weights,
    }
    return runs, starts


def _build_repeat_spans(runs: pa.RecordBatch, repeat_flags: np.ndarray) -> ColumnBatch:
    """Return the spans of repeated windows, given a flag per window in runs with nonzero weight."""
    doc_ids, starts, counts = (
        runs[name].to_numpy() for name in ("doc_id", "first", "count")
    )
    is_repeated = np.repeat(runs["weight"].to_numpy() == 0, counts)
    is_repeated[~is_repeated] = repeat_flags
    run_indices = arrays.counts_to_row_indices(counts)[is_repeated]
    word_indices = arrays.ranges(starts, counts)[is_repeated]
    offsets = arrays.find_run_offsets(
        run_indices, word_indices - np.arange(len(word_indices))
    )
    span_starts = offsets[:-1]
    return {
        "doc_id": doc_ids[run_indices[span_starts]],
        "first": word_indices[span_starts],
        "count": np.diff(offsets),
    }


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "count")).alias("spans")
    )


def _build_span_mask(words: Words, spans: pa.Array, reach: int) -> np.ndarray:
    """Return a mask of the words covered by `spans`, extending each span by `reach` words."""
    flat_spans = spans.flatten()
    span_counts = spans.value_lengths().fill_null(0).to_numpy()
    starts = (
        np.repeat(words.bounds[:-1], span_counts) + flat_spans.field("first").to_numpy()
    )
    ends = starts + flat_spans.field("count").to_numpy() + reach
    size = len(words.starts) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    return coverage[:-1] > 0


def _remove_spans(chunk: pa.RecordBatch, window: int) -> ColumnBatch:
    words = split_words(chunk["text"])
    is_removed = _build_span_mask(words, chunk["spans"], window - 1)
    doc_indices = arrays.counts_to_row_indices(words.counts)
    offsets = arrays.find_run_offsets(doc_indices, is_removed)
    span_starts = offsets[:-1][is_removed[offsets[:-1]]]
    span_lengths = np.diff(offsets)[is_removed[offsets[:-1]]]
    return {
        "doc_id": chunk["doc_id"],
        "text": words.joined(np.flatnonzero(~is_removed)),
        "n_words": words.counts,
        "n_removed": np.bincount(doc_indices[is_removed], minlength=len(chunk)),
        "removed": arrays.to_struct_lists(
            np.searchsorted(span_starts, words.bounds),
            first_word=span_starts - words.bounds[doc_indices[span_starts]],
            n_words=span_lengths,
        ),
    }
