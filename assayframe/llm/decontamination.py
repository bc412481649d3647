"""Detect exact and approximate matches of benchmark passages in documents by q-gram filtering.

If a passage of m characters occurs with at most k edits, then at least m + 1 - q(k + 1) of its
q-grams also occur, on at most k + 1 adjacent diagonals (the q-gram lemma; Jokinen and Ukkonen,
1991). Shared q-grams are counted in a sliding window over overlapping diagonal bands, following
Rasmussen, Stoye and Myers (2006), and only passages that reach this threshold are aligned. The
filter has no false negatives, regardless of a passage's offset within its benchmark item.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.llm import arrays
from assayframe.llm.documents import prepare_corpus, drop_documents
from assayframe.llm.tasks import (
    MEGABYTE,
    BatchIterator,
    ColumnBatch,
    map_chunks,
    map_stream,
)
from assayframe.sources.scratch import materialize

BLOCK_PASSAGES = 20_000

_BLANK = ord(" ")
_HITS_AT_ONCE = 2_000_000
_PASSAGES_AT_ONCE = 4096
_STARTS_PER_STRETCH = 1024
_SLOTS_PER_QGRAM = 32
_MATCHES = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item against a document.

    Text is case-folded, and each run of non-alphanumeric characters is collapsed to one space. An
    item's passages are its substrings of `passage_chars` and `excerpt_chars` characters at every
    offset, each allowing `edit_rate` edits per character. A shorter item is itself a passage. Any
    even shorter sequence of `quote_words` words is also a passage, but must match exactly.
    Passages under `min_chars` are ignored because they would match by chance.
    """

    passage_chars: int = 96
    edit_rate: float = 0.1
    min_chars: int = 32
    q: int = 8
    excerpt_chars: int = 68
    quote_words: int = 13

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not (
            1 <= self.q <= 8 and len(lengths) and self.least_shared(lengths).min() > 0
        ):
            raise ValueError(
                "q must be 8 at most, and so small that edits leave a q-gram intact"
            )
        if self.quote_words < 1:
            raise ValueError("a quote needs a word")

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(length * self.edit_rate + 1e-9).astype(np.int64)

    def least_shared(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of shared q-grams in a match, per the q-gram lemma."""
        return length + 1 - self.q * (self.edits(length) + 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchConfig = MatchConfig(),
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) with a matching passage.

    The output has `doc_id`, `item_id`, the minimum `edits` of any passage, and the character range
    [`start`, `end`) spanning all matches. Null and empty texts never match. Rows with a null
    `doc_id` are dropped, and the rest are deduplicated by id. The search never shuffles documents:
    the benchmark is broadcast in blocks about the size of `block_passages` concatenated passages,
    and the corpus is scanned once per block.
    """
    return _find_matches(prepare_corpus(docs), benchmark, tolerance, block_passages)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each `doc_id` with a `contaminated` flag and its matched item count (`n_items`)."""
    corpus = prepare_corpus(docs)
    match_counts = _find_matches(corpus, benchmark, tolerance).groupBy("doc_id").count()
    n_items = F.coalesce("count", F.lit(0))
    joined = corpus.select("doc_id").join(match_counts, "doc_id", "left")
    return joined.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark passage, preserving all columns."""
    return drop_documents(
        docs, lambda corpus: _find_matches(corpus, benchmark, tolerance)
    )


def _find_matches(
    corpus: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchConfig,
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    passages = map_chunks(
        items, partial(_split_into_segments, tolerance), "item_id bigint, chars binary"
    )
    passages = materialize(passages.distinct(), "passages")
    total_chars = (
        passages.agg(F.sum(F.length("chars"))).first()[0] or 0
    ) // np.uint32().itemsize
    num_blocks = max(
        math.ceil(total_chars / (block_passages * tolerance.passage_chars)), 1
    )

    def search_block(block_id: int) -> DataFrame:
        block = passages.filter(
            F.pmod(F.xxhash64("item_id", "chars"), F.lit(num_blocks)) == block_id
        )
        broadcast = corpus.sparkSession.sparkContext.broadcast(block.toArrow())
        block_matches = map_stream(
            corpus,
            partial(_search_passages, broadcast, tolerance),
            _MATCHES,
            MEGABYTE // 2,
        )
        materialized = materialize(block_matches, "benchmark-matches")
        broadcast.destroy()
        return materialized

    matches = reduce(DataFrame.unionByName, map(search_block, range(num_blocks)))
    return matches.groupBy("doc_id", "item_id").agg(
        F.min("edits").alias("edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that case-folds alphanumeric code points and maps others to a space."""
    table = np.full(sys.maxunicode + 1, _BLANK, np.uint32)
    alnum_codes = np.flatnonzero(
        np.strings.isalnum(np.arange(len(table), dtype=np.uint32).view("U1"))
    )
    table[alnum_codes] = [ord(chr(code).casefold()[0]) for code in alnum_codes.tolist()]
    return table


class _TextBuffer:
    """Concatenated normalised texts, padded with `gap` zeros before each and after the last.

    `chars` holds the code points, text `t` occupies `starts[t]:ends[t]`, and `offset` maps a
    buffer position back to an offset in the original text.
    """

    def __init__(self, texts: pa.Array, gap: int):
        strings = texts.to_pylist()
        lengths = np.array([len(text) for text in strings], np.int64)
        self._origins = arrays.counts_to_offsets(lengths + gap) + gap
        joined = ("\0" * gap).join(["", *strings, ""])
        folded = _build_case_fold_table().take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        folded[arrays.ranges(self._origins - gap, np.full(len(self._origins), gap))] = 0
        is_non_space = folded != _BLANK
        self._kept = np.flatnonzero(is_non_space | np.roll(is_non_space, 1))
        self.chars = folded[self._kept]
        self.starts = np.searchsorted(self._kept, self._origins[:-1])
        self.ends = np.searchsorted(self._kept, self._origins[:-1] + lengths)

    def offset(self, text: np.ndarray, place: np.ndarray) -> np.ndarray:
        return (
            self._kept[place.clip(self.starts[text], self.ends[text])]
            - self._origins[text]
        )


def _split_into_segments(tolerance: MatchConfig, items: pa.RecordBatch) -> ColumnBatch:
    """Split items into overlapping segments so that every passage is fully contained in one.

    Each segment includes one extra character at both ends for detecting word boundaries.
    """
    buffer = _TextBuffer(items["text"], gap=1)
    start = buffer.starts + (buffer.chars[buffer.starts] == _BLANK)
    end = buffer.ends - (buffer.chars[buffer.ends - 1] == _BLANK)
    extra_segments = (end - start - tolerance.passage_chars).clip(
        min=0
    ) // _STARTS_PER_STRETCH
    counts = np.where(end - start < tolerance.min_chars, 0, 1 + extra_segments)
    item_idx = arrays.counts_to_row_indices(counts)
    segment_start = start[item_idx] + _STARTS_PER_STRETCH * arrays.ranges(
        np.zeros_like(counts), counts
    )
    length = (end[item_idx] - segment_start).clip(
        max=_STARTS_PER_STRETCH + tolerance.passage_chars - 1
    ) + 2
    chars = buffer.chars[arrays.ranges(segment_start - 1, length)].clip(min=_BLANK)
    return {
        "item_id": items["item_id"].take(item_idx),
        "chars": arrays.to_binary(chars, arrays.counts_to_offsets(length)),
    }


def _search_passages(
    passages: Broadcast, tolerance: MatchConfig, chunks: BatchIterator
) -> Iterator[ColumnBatch]:
    index = _PassageIndex(passages.value["chars"].combine_chunks(), tolerance)
    item_ids = passages.value["item_id"].combine_chunks()
    for chunk in chunks:
        # Use enough padding that no band spans two texts.
        buffer = _TextBuffer(
            chunk["text"], gap=tolerance.passage_chars + 2 * index.band_width
        )
        for candidates in index.candidates(buffer.chars):
            segment_idx, start, end, edits = index.verify(buffer.chars, *candidates)
            text_idx = (
                np.searchsorted(buffer.starts, (start + end) // 2, side="right") - 1
            )
            run_starts = arrays.find_run_offsets(text_idx, segment_idx)[:-1]
            yield {
                "doc_id": chunk["doc_id"].take(text_idx[run_starts]),
                "item_id": item_ids.take(segment_idx[run_starts]),
                "start": buffer.offset(
                    text_idx[run_starts], np.minimum.reduceat(start, run_starts)
                ),
                "end": buffer.offset(
                    text_idx[run_starts], np.maximum.reduceat(end, run_starts)
                ),
                "edits": np.minimum.reduceat(edits, run_starts),
            }


class _PassageIndex:
    """Inverted index of q-gram positions in a block of segments.

    A hit is a shared q-gram, encoded as one integer that packs its diagonal band and its position
    in the block. Hash collisions can only increase hit counts.
    """

    def __init__(self, segments: pa.Array, tolerance: MatchConfig):
        chars, self._stretches = arrays.from_binary(segments, np.uint32)
        self._tolerance = tolerance
        self._chars = np.pad(chars, (0, tolerance.passage_chars))
        # Bands overlap by the maximum edit distance, so every alignment fits within a single band.
        self._overlap = int(tolerance.edits(tolerance.passage_chars))
        self._step_bits = self._overlap.bit_length()
        self.band_width = 2**self._step_bits + self._overlap

        segment_idx = arrays.counts_to_row_indices(np.diff(self._stretches))
        self._lengths, self._budgets = self._passages_by_place(chars, segment_idx)
        self._needed = self._lengths + 1 - tolerance.q * (self._budgets + 1)
        min_hits = self._needed.min(
            axis=0, where=self._lengths > 0, initial=tolerance.passage_chars
        )
        self._least_needed = np.minimum.reduceat(min_hits, self._stretches[:-1])[
            segment_idx
        ]

        positions = arrays.ranges(
            self._stretches[:-1] + 1, np.diff(self._stretches) - tolerance.q - 1
        )
        self._slot_bits = min(
            max(len(positions) * _SLOTS_PER_QGRAM, 1).bit_length(), 23
        )
        slots = self._slots(chars)[positions]
        self._entries = positions[np.argsort(slots)]
        sizes = np.bincount(slots, minlength=2**self._slot_bits)
        self._is_used = sizes > 0
        self._bounds = arrays.counts_to_offsets(sizes).astype(np.int32)

    def candidates(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of passages that reach the hit threshold within a band.

        Each candidate has a passage kind, a position in the block and an earliest start in `chars`.
        """
        span = self._tolerance.passage_chars - self._tolerance.q
        lookahead = int(self._least_needed.min(initial=span + 1)) - 1
        for hits in self._hits(chars):
            # A passage has at least n hits if the nth, counting from its first, falls within it.
            first_idx = np.flatnonzero(
                hits[lookahead:] - hits[: max(len(hits) - lookahead, 0)] <= span
            )
            hits = np.append(hits, np.iinfo(np.int64).max)
            nth_hit = hits.take(
                first_idx + self._least_needed[hits[first_idx] % 2**32] - 1, mode="clip"
            )
            is_dense = nth_hit - span <= hits[first_idx]
            for dense_idx, last_hit in _iter_batches(
                first_idx[is_dense], nth_hit[is_dense]
            ):
                min_start = np.maximum(last_hit - span, hits[dense_idx] >> 32 << 32)
                min_start = np.maximum(
                    min_start,
                    np.where(dense_idx, hits[dense_idx - 1], min_start - 1) + 1,
                )
                counts = hits[dense_idx] - min_start + 1
                start = arrays.ranges(min_start, counts)
                hit_idx = np.repeat(dense_idx, counts)
                band, positions = np.divmod(start, 2**32)
                lengths = self._lengths[:, positions]
                threshold_hit = hits.take(
                    hit_idx + self._needed[:, positions] - 1, mode="clip"
                )
                meets_threshold = (lengths > 0) & (
                    threshold_hit <= start + lengths - self._tolerance.q
                )
                candidate_idx, kind = np.nonzero(meets_threshold.T)
                window_start = (band << self._step_bits) + positions
                yield from _iter_batches(
                    kind, positions[candidate_idx], window_start[candidate_idx]
                )

    def verify(
        self,
        chars: np.ndarray,
        kind: np.ndarray,
        place: np.ndarray,
        window_start: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the segment index, start, end and edits of candidates within their edit limit."""
        lengths = self._lengths[kind, place]
        max_edits = self._budgets[kind, place]
        max_length = self._tolerance.passage_chars
        width = self.band_width
        patterns = sliding_window_view(self._chars, max_length)[place]
        windows = sliding_window_view(chars, max_length + width)[window_start]

        # Fast path: most matches are exact and can be confirmed on their first q-gram's diagonal.
        prefix_matches = [
            windows[:, n : n + width] == patterns[:, n, None]
            for n in range(self._tolerance.q)
        ]
        diagonal = np.logical_and.reduce(prefix_matches).argmax(axis=1)
        mismatches = (
            sliding_window_view(chars, max_length)[window_start + diagonal] != patterns
        )
        is_inexact = (mismatches & (np.arange(max_length) < lengths[:, None])).any(
            axis=1
        )
        alignments = np.array([np.zeros_like(diagonal), diagonal, diagonal])
        alignments[:, is_inexact] = self._align(
            *(arr[is_inexact] for arr in (patterns, windows, lengths, max_edits))
        )

        edits, start_diag, end_diag = alignments
        segment_idx = np.searchsorted(self._stretches, place, side="right") - 1
        results = (
            segment_idx,
            window_start + start_diag,
            window_start + end_diag + lengths,
            edits,
        )
        return tuple(values[edits <= max_edits] for values in results)

    def _passages_by_place(
        self, chars: np.ndarray, segment_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the lengths and edit limits of the passages starting at each position.

        There is one row per kind (full passage, excerpt, quote), with 0 where no passage starts.
        """
        tolerance = self._tolerance
        lengths = np.zeros((3, len(chars)), np.int32)
        lengths[0] = (np.diff(self._stretches) - 2).clip(max=tolerance.passage_chars)[
            segment_idx
        ]
        lengths[1] = tolerance.excerpt_chars
        space_positions = np.flatnonzero(chars == _BLANK)
        quote_starts = space_positions[: -tolerance.quote_words] + 1
        lengths[2, quote_starts] = (
            space_positions[tolerance.quote_words :] - quote_starts
        )
        lengths[1:] *= lengths[1:] < np.minimum.accumulate(lengths[:-1])
        remaining_chars = self._stretches[segment_idx + 1] - 1 - np.arange(len(chars))
        remaining_chars[self._stretches[:-1]] = 0
        lengths *= (lengths >= tolerance.min_chars) & (lengths <= remaining_chars)
        max_edits = np.zeros_like(lengths)
        max_edits[:2] = tolerance.edits(lengths[:2])
        return lengths, max_edits

    def _align(
        self,
        patterns: np.ndarray,
        windows: np.ndarray,
        lengths: np.ndarray,
        max_edits: np.ndarray,
    ) -> np.ndarray:
        """Compute each passage's banded edit distance and its start and end diagonals.

        Each dynamic programming cell stores its edit count times the band width, plus the start
        diagonal of its path. A passage is pruned once it exceeds its edit limit.
        """
        width, q = self.band_width, self._tolerance.q
        edit_cost = np.min_scalar_type((windows.shape[1] + q) * width).type(width)
        alignments = np.zeros((3, len(patterns)), np.int64)
        active = np.arange(len(patterns))
        costs = np.repeat(
            np.arange(width, dtype=edit_cost.dtype)[:, None], len(patterns), axis=1
        )
        for offset in range(0, lengths.max(initial=0), q):
            if not len(active):
                break
            text = windows[active, offset : offset + q + width].T.copy()
            remaining = lengths[active] - offset
            for row, char in enumerate(patterns[active, offset : offset + q].T.copy()):
                new_costs = costs + (text[row : row + width] != char) * edit_cost
                np.minimum(new_costs[:-1], costs[1:] + edit_cost, out=new_costs[:-1])
                for shift in (2**bit for bit in range(self._step_bits)):
                    np.minimum(
                        new_costs[shift:],
                        new_costs[:-shift] + shift * edit_cost,
                        out=new_costs[shift:],
                    )
                costs += (new_costs - costs) * (row < remaining).astype(edit_cost.dtype)
            edits, start_diag = np.divmod(costs.min(axis=0), width)
            is_done = (remaining <= q) | (edits > max_edits[active])
            alignments[:, active[is_done]] = (
                edits[is_done],
                start_diag[is_done],
                costs[:, is_done].argmin(axis=0),
            )
            active = active[~is_done]
            costs = costs.compress(~is_done, axis=1)
        return alignments

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot, using the low byte of each character."""
        low_bytes = np.concatenate([chars.astype(np.uint8), np.zeros(8, np.uint8)])
        qgrams = np.ndarray(len(chars), "<u8", low_bytes, strides=(1,)) << (
            64 - 8 * self._tolerance.q
        )
        qgrams ^= qgrams >> 32
        qgrams *= 0x9E3779B97F4A7C15
        qgrams >>= 64 - self._slot_bits
        return qgrams.view(np.int64)

    def _hits(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all hits in sorted, bounded batches that overlap by more than a band's span."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self._is_used[slots] & (chars > 0))
        entry_starts = self._bounds[slots[positions]]
        counts = self._bounds[slots[positions] + 1] - entry_starts
        batch_overlap = self._tolerance.passage_chars + self.band_width
        batch_offsets = arrays.find_run_offsets(np.cumsum(counts) // _HITS_AT_ONCE)
        for start, end in zip(batch_offsets[:-1], batch_offsets[1:]):
            batch = slice(start, end + batch_overlap)
            entries = self._entries[arrays.ranges(entry_starts[batch], counts[batch])]
            diagonal = np.repeat(positions[batch], counts[batch]) - entries
            hits = diagonal >> self._step_bits << 32 | entries
            in_band_overlap = diagonal & (2**self._step_bits - 1) < self._overlap
            yield arrays.sorted_distinct(
                np.concatenate([hits, hits[in_band_overlap] - 2**32])
            )


def _iter_batches(*columns: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(columns[0]), _PASSAGES_AT_ONCE):
        yield np.array(
            [column[start : start + _PASSAGES_AT_ONCE] for column in columns]
        )
