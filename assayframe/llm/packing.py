"""Pack documents into context windows that each contain a given mixture of sources.

Each source has a token queue, and the queues are scheduled by deficit round-robin (Shreedhar and
Varghese, 1996). In each round a queue is credited with its share of one window, emits as many whole
tokens as its credit allows, and carries over the remainder as its deficit. The rounds form a single
stream that is split into windows, so only the final window can be partial.

Because documents can be split at any token, a queue's deficit can be computed from the round number
alone. Every task can therefore resume the same global schedule at its own documents, and the result
is independent of partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.llm import arrays
from assayframe.llm.documents import select_texts, deduplicate_by_id
from assayframe.llm.tasks import ColumnBatch, map_chunks
from assayframe.llm.tokenizer import Tokenizer
from assayframe.operators.ordering import running_total
from assayframe.sources.scratch import create_literal_df, materialize

# Fixed-point units per token. Integer credit keeps the schedule deterministic across machines.
_WEIGHT_SCALE = 2**24

_PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    window: int = 2048,
    mixture: Mapping[str, float] | None = None,
    max_queues: int = 32,
) -> DataFrame:
    """Split documents, each terminated by `end_id`, into pieces that fill windows without gaps.

    `mixture` maps values of the `source` column to weights. When a source is exhausted, its share
    is redistributed to the others, and unweighted sources come last, so no token is dropped or
    repeated. By default, sources are weighted by their share of the corpus so that they all finish
    together. In that case the `max_queues` sources with the most tokens get dedicated queues. The
    rest share one queue that is subdivided in the same way, so every source keeps its share,
    including the null source. Within a source, documents are ordered by a hash of their id.

    Returns one row per piece with `doc_id`, `source`, `start` (within the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` (within the sequence) and `ids` (little-endian uint32).
    A null or empty text yields only the end id. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    if window < 1 or any(weight < 0 for weight in (mixture or {}).values()):
        raise ValueError(
            "a window needs room for a token, and weights cannot be negative"
        )
    unique_docs = deduplicate_by_id(
        docs.select("doc_id", "text", F.col("source").cast("string"))
    )
    id_type = np.min_scalar_type(max(tokenizer.vocabulary_size - 1, end_id))
    encoded = _encode(
        select_texts(unique_docs, F.col("source")), tokenizer, end_id, id_type
    )
    encoded = materialize(encoded, "token-queues")
    token_counts = dict(encoded.groupBy("source").sum("doc_tokens").collect())
    ranked_sources = sorted(
        token_counts, key=lambda source: (-token_counts[source], source is None, source)
    )
    dedicated_sources = sorted(mixture) if mixture else ranked_sources[:max_queues]
    sources = list(dict.fromkeys([*dedicated_sources, *ranked_sources]))
    totals = [token_counts.get(source, 0) for source in sources]
    weights = (
        [*(mixture[source] for source in dedicated_sources), 0] if mixture else None
    )
    bounds = [*range(len(dedicated_sources) + 1), len(sources)]
    schedule = NestedRoundRobin(totals, bounds, window, max(max_queues, 2), weights)

    queue_lookup = create_literal_df(
        docs.sparkSession, enumerate(sources), "queue int, name string"
    )
    with_queues = encoded.join(
        F.broadcast(queue_lookup), F.col("source").eqNullSafe(F.col("name"))
    )
    doc_sizes = with_queues.select(
        "doc_id", "queue", "doc_tokens", F.xxhash64("doc_id").alias("lot")
    )

    def split_documents(chunk: pa.RecordBatch) -> ColumnBatch:
        doc_start = chunk["weight_before"].to_numpy()
        doc_tokens = chunk["doc_tokens"].to_numpy()
        queue = chunk["queue"].to_numpy()
        doc_idx, source_offset, stream_offset, length = schedule.pieces(
            queue, doc_start, doc_start + doc_tokens
        )
        ids, _ = arrays.from_binary(chunk["ids"], id_type)
        return {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "source": chunk["source"].take(doc_idx),
            "start": source_offset - doc_start[doc_idx],
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": stream_offset // window,
            "offset": stream_offset % window,
            "ids": arrays.to_binary(
                ids.astype("<u4"), arrays.counts_to_offsets(length)
            ),
        }

    doc_offsets = running_total(
        doc_sizes, "queue", ["lot", "doc_id"], F.col("doc_tokens")
    )
    doc_offsets = doc_offsets.select("doc_id", "queue", "weight_before")
    with_offsets = encoded.join(doc_offsets.hint("shuffle_hash"), "doc_id")
    return map_chunks(with_offsets, split_documents, _PIECES_SCHEMA, weigh="ids")


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `ids`, `doc_ids` and `offsets`.

    `doc_ids` and `offsets` have one entry per piece. A short sequence is padded to `window` tokens
    unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )

    def pad_sequences(chunk: pa.RecordBatch) -> ColumnBatch:
        ids, offsets = arrays.from_binary(chunk["ids"], np.dtype("<u4"))
        n_tokens = np.diff(offsets)
        padded_offsets = arrays.counts_to_offsets(
            np.where(np.bitwise_count(n_tokens) == 1, n_tokens, window)
        )
        padded = np.full(padded_offsets[-1], pad_id, np.int32)
        padded[arrays.ranges(padded_offsets[:-1], n_tokens)] = ids
        id_lists = pa.ListArray.from_arrays(padded_offsets.astype(np.int32), padded)
        return dict(zip(chunk.column_names, chunk.columns)) | {
            "n_tokens": n_tokens,
            "ids": id_lists,
        }

    schema = (
        "sequence_id bigint, n_tokens bigint, ids array<int>, "
        "doc_ids array<bigint>, offsets array<bigint>"
    )
    return map_chunks(sequences, pad_sequences, schema, weigh="ids")


class DeficitRoundRobin:
    """A deficit round-robin schedule for queues of known length, with random access to any round.

    The schedule is stored as phases. Within a phase each queue receives a fixed quantum per round,
    and a new phase begins when a queue is exhausted.
    """

    def __init__(self, totals: Sequence[int], weights: Sequence[float], window: int):
        self._window = window
        self._totals = np.array(totals, np.int64)
        first_rounds = [0]
        credits = [[0] * len(totals)]
        quanta = []
        while any(
            backlog := [
                max(t * _WEIGHT_SCALE - credit, 0)
                for t, credit in zip(totals, credits[-1])
            ]
        ):
            shares = [
                Fraction(weight) * bool(remaining)
                for weight, remaining in zip(weights, backlog)
            ]
            shares = shares if any(shares) else backlog
            quanta.append(
                [-(-share * window * _WEIGHT_SCALE // sum(shares)) for share in shares]
            )
            rounds = min(
                -(-remaining // quantum)
                for remaining, quantum in zip(backlog, quanta[-1])
                if quantum
            )
            first_rounds.append(first_rounds[-1] + rounds)
            credits.append(
                [c + rounds * quantum for c, quantum in zip(credits[-1], quanta[-1])]
            )
        self._first_rounds = np.array(first_rounds)
        self._credits = self._whole_and_fraction(credits)
        self._quanta = self._whole_and_fraction([*quanta, [0] * len(totals)])

    def served(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens a queue emits in `rounds` rounds: its credit minus its deficit."""
        phase = np.searchsorted(self._first_rounds, rounds, side="right") - 1
        elapsed = rounds - self._first_rounds[phase]
        whole, fraction = (
            self._credits[:, phase, queue] + elapsed * self._quanta[:, phase, queue]
        )
        return np.minimum(whole + fraction // _WEIGHT_SCALE, self._totals[queue])

    def pieces(
        self, queue: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token spans of the queues at round and window boundaries.

        Returns each piece's span index, queue offset, output stream offset and length.
        """
        first_round = self._round_of(queue, start)
        n_rounds = self._round_of(queue, end - 1) - first_round + 1
        # A queue with a quantum below one token skips rounds, so schedule its tokens individually.
        is_sparse = n_rounds > end - start
        n_rounds = np.minimum(n_rounds, end - start)
        span_idx = arrays.counts_to_row_indices(n_rounds)
        rounds = arrays.ranges(np.where(is_sparse, start, first_round), n_rounds)
        queue = queue[span_idx]
        is_sparse = is_sparse[span_idx]
        rounds[is_sparse] = self._round_of(queue[is_sparse], rounds[is_sparse])
        run_starts = arrays.find_run_offsets(span_idx, rounds)[:-1]
        span_idx = span_idx[run_starts]
        rounds = rounds[run_starts]
        queue = queue[run_starts]

        served = self.served(queue, rounds)
        queue_offset = np.maximum(served, start[span_idx])
        length = (
            np.minimum(self.served(queue, rounds + 1), end[span_idx]) - queue_offset
        )
        stream_offset = queue_offset - served
        for other_queue in range(len(self._totals)):
            stream_offset += self.served(other_queue, rounds + (other_queue < queue))

        first_window = stream_offset // self._window
        n_windows = (
            (stream_offset + length - 1) // self._window - first_window + 1
        ) * (length > 0)
        segment_idx = arrays.counts_to_row_indices(n_windows)
        window_start = arrays.ranges(first_window, n_windows) * self._window
        piece_start = np.maximum(stream_offset[segment_idx], window_start)
        piece_end = np.minimum(
            (stream_offset + length)[segment_idx], window_start + self._window
        )
        return (
            span_idx[segment_idx],
            queue_offset[segment_idx] + piece_start - stream_offset[segment_idx],
            piece_start,
            piece_end - piece_start,
        )

    def _round_of(self, queue: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Binary search for the round in which a queue emits the token at `offset`."""
        low = np.zeros_like(offset)
        high = np.full_like(offset, self._first_rounds[-1])
        while (high - low > 1).any():
            middle = (low + high) // 2
            is_served = self.served(queue, middle) > offset
            low = np.where(is_served, low, middle)
            high = np.where(is_served, middle, high)
        return low

    @staticmethod
    def _whole_and_fraction(amounts: list[list[int]]) -> np.ndarray:
        """Split into whole and fractional parts so multiplying by a round number fits in int64."""
        exact = np.array(amounts, object)
        return np.array([exact // _WEIGHT_SCALE, exact % _WEIGHT_SCALE], np.int64)


class NestedRoundRobin:
    """A hierarchical schedule in which queue `n` serves sources `bounds[n]:bounds[n + 1]`.

    A shared queue is fed by a child schedule whose round length matches the queue's quantum. Each
    child has at most `fan_out` queues, so the depth is logarithmic in the number of sources.
    """

    def __init__(
        self,
        totals: Sequence[int],
        bounds: Sequence[int],
        window: int,
        fan_out: int,
        weights: Sequence[float] | None = None,
    ):
        groups = [totals[start:end] for start, end in pairwise(bounds)]
        group_totals = [sum(group) for group in groups]
        weights = weights or group_totals
        self._bounds = np.array(bounds)
        self._outer = DeficitRoundRobin(group_totals, weights, window)
        self._inner = {}
        for queue, (group, weight) in enumerate(zip(groups, weights)):
            if len(group) > 1:
                child_bounds = [
                    *range(0, len(group), math.ceil(len(group) / fan_out)),
                    len(group),
                ]
                quantum = (
                    math.ceil(window * weight / sum(weights)) if weight else window
                )
                self._inner[queue] = NestedRoundRobin(
                    group, child_bounds, quantum, fan_out
                )

    def pieces(
        self, source: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token spans like `DeficitRoundRobin.pieces`, indexed by source instead of queue."""
        queue = np.searchsorted(self._bounds, source, side="right") - 1
        is_shared = np.diff(self._bounds)[queue] > 1
        segments = [
            np.array([np.arange(len(start)), start, start, end - start])[:, ~is_shared]
        ]
        for shared_queue in np.unique(queue[is_shared]).tolist():
            rows = np.flatnonzero(queue == shared_queue)
            child_source = source[rows] - self._bounds[shared_queue]
            row_idx, *extent = self._inner[shared_queue].pieces(
                child_source, start[rows], end[rows]
            )
            segments.append(np.array([rows[row_idx], *extent]))
        segments = np.concatenate(segments, axis=1)
        span_idx, source_offset, queue_offset, size = segments[
            :, np.argsort(segments[0], stable=True)
        ]
        segment_idx, piece_start, stream_offset, length = self._outer.pieces(
            queue[span_idx], queue_offset, queue_offset + size
        )
        return (
            span_idx[segment_idx],
            source_offset[segment_idx] + piece_start - queue_offset[segment_idx],
            stream_offset,
            length,
        )


def _encode(
    corpus: DataFrame, tokenizer: Tokenizer, end_id: int, id_type: np.dtype
) -> DataFrame:
    def encode_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        ids, offsets = tokenizer.encode(chunk["text"], end_id)
        return {
            "doc_id": chunk["doc_id"],
            "source": chunk["source"],
            "doc_tokens": np.diff(offsets),
            "ids": arrays.to_binary(ids.astype(id_type), offsets),
        }

    schema = "doc_id bigint, source string, doc_tokens bigint, ids binary"
    return map_chunks(corpus, encode_chunk, schema)
