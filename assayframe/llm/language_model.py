"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every training n-gram is inserted, so the filter grows with the corpus. A filter within the size
limit is broadcast, and texts are scored map-side. A larger filter stays sharded, and lookups are
shuffled to the shards. Both strategies produce the same scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from assayframe.llm import arrays
from assayframe.llm.bloom_counts import LEVEL_COUNTS, BloomCounts, build_shard
from assayframe.llm.documents import prepare_corpus
from assayframe.llm.ngram_counts import (
    NGrams,
    split_by_shard,
    count_ngrams,
    estimate_shard_count,
    count_text_bytes,
)
from assayframe.llm.tasks import (
    MEGABYTE,
    BatchIterator,
    ColumnBatch,
    groups,
    map_chunks,
    map_stream,
)
from assayframe.llm.unigrams import UnigramStats, Vocabulary, build_vocabulary
from assayframe.operators.partitioning import get_shuffle_partitions
from assayframe.sources.scratch import materialize

_SCORES_SCHEMA = "doc_id bigint, score double"
_MESSAGE = "shard bigint, batch bigint, words binary"
_MESSAGE_FIELDS = ["shard", "batch", "words"]


@dataclass(frozen=True)
class WittenBellSmoothing:
    """Witten-Bell interpolation, down to the unigram distribution.

    A history h gives weight t / (c(h) + t) to the next lower order. Its number of distinct
    successors, t, is not stored but estimated with Heaps' law as `spread * c(h) ** growth`.
    """

    order: int
    unigrams: UnigramStats
    spread: float = 30.0
    growth: float = 0.6

    def log10_probabilities(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Score each text, using `lookup_levels` to map distinct keys to quantized count levels."""
        ngrams = NGrams(texts, self.order)
        counts = np.zeros(ngrams.n_tokens.sum() + 1)
        for n, (keys, positions) in enumerate(zip(ngrams.keys, ngrams.places), start=1):
            codes, distinct_keys = arrays.factorize(keys)
            estimates = LEVEL_COUNTS[lookup_levels(distinct_keys)][codes]
            if n == 1:
                counts[positions], counts[0] = estimates, estimates[-1]
                probability = self.unigrams.probability(counts)
                continue
            # An n-gram's count cannot exceed its (n-1)-grams'. Capping removes most filter errors.
            history_counts = counts[positions - 1]
            counts[positions] = np.minimum(
                estimates, np.minimum(history_counts, counts[positions])
            )
            n_successors = self.spread * history_counts.clip(min=1) ** self.growth
            smoothed = counts[positions] + n_successors * probability[positions]
            probability[positions] = smoothed / (history_counts + n_successors)
        return ngrams.sum_by_text(np.log10(probability[1:]))


@dataclass(frozen=True)
class LanguageModel:
    """A materialized `filter` (`shard`, `words`) with `shards` shards and an exact `vocabulary`."""

    filter: DataFrame
    shards: int
    smoothing: WittenBellSmoothing
    vocabulary: Vocabulary


def train_language_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 12
) -> LanguageModel:
    """Train a model on all n-grams up to `order`. A null text contributes only an end token.

    At 12 bits per entry, the false positive rate is about 1 in 200 lookups.
    """

    def build_filter_shard(
        shard: int, keys: np.ndarray, counts: np.ndarray
    ) -> ColumnBatch:
        return {
            "shard": [shard],
            "words": [build_shard(keys, counts, bits_per_entry).tobytes()],
        }

    corpus = prepare_corpus(docs).select("text")
    n_shards = estimate_shard_count(corpus)
    vocabulary = build_vocabulary(corpus, n_shards)
    filter_shards = count_ngrams(
        corpus, order, n_shards, build_filter_shard, "shard int, words binary"
    )
    bloom_filter = materialize(filter_shards, "bloom-filter")
    return LanguageModel(
        bloom_filter,
        n_shards,
        WittenBellSmoothing(order, vocabulary.unigrams),
        vocabulary,
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_bytes: int = 128 * MEGABYTE
) -> DataFrame:
    """Return each `doc_id` with its `score`, the log10 probability of its text and end token.

    Null texts are treated as empty. Rows with a null id are dropped, and the rest are deduplicated
    by id.
    """
    filter_bytes = model.filter.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    score_fn = (
        _score_by_broadcast
        if filter_bytes <= max_broadcast_bytes
        else _score_by_routing
    )
    return score_fn(prepare_corpus(docs), model)


def _score_by_broadcast(corpus: DataFrame, model: LanguageModel) -> DataFrame:
    """Score with a broadcast filter, collected shard by shard to avoid holding a second copy."""
    smoothing = model.smoothing
    shard_sizes = np.zeros(model.shards, np.int64)
    for shard, n_bytes in model.filter.select(
        "shard", F.octet_length("words")
    ).collect():
        shard_sizes[shard] = n_bytes // 8
    offsets = arrays.counts_to_offsets(shard_sizes)
    buffer = bytearray(8 * offsets[-1])
    for shard, words in model.filter.toLocalIterator():
        buffer[8 * offsets[shard] : 8 * offsets[shard + 1]] = words
    broadcast_filter = corpus.sparkSession.sparkContext.broadcast(buffer)

    def score_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        counts = BloomCounts(np.frombuffer(broadcast_filter.value, np.uint64), offsets)
        scores = smoothing.log10_probabilities(chunk["text"], counts.levels)
        return {"doc_id": chunk["doc_id"], "score": scores}

    return map_chunks(corpus, score_chunk, _SCORES_SCHEMA)


def _score_by_routing(corpus: DataFrame, model: LanguageModel) -> DataFrame:
    """Score document batches by routing their distinct n-grams to the shards for level lookups."""
    smoothing = model.smoothing
    n_shards = model.shards
    n_batches = max(
        count_text_bytes(corpus) // (4 * MEGABYTE), 4 * get_shuffle_partitions(corpus)
    )

    def group_by_batch() -> GroupedData:
        return corpus.withColumn(
            "batch", F.pmod(F.xxhash64("doc_id"), n_batches)
        ).groupBy("batch")

    def get_distinct_keys(texts: pa.Array) -> np.ndarray:
        return arrays.sorted_distinct(
            np.concatenate(NGrams(texts, smoothing.order).keys)
        )

    def build_requests(batch: pa.Table) -> pa.Table:
        keys = get_distinct_keys(batch["text"].combine_chunks())
        shard_ids, offsets = split_by_shard(keys, n_shards)
        payloads = arrays.to_binary(keys, offsets).cast(pa.binary())
        return pa.table(
            [shard_ids, pa.repeat(batch["batch"][0], len(shard_ids)), payloads],
            _MESSAGE_FIELDS,
        )

    def score_batch(batch: pa.Table, responses: pa.Table) -> pa.Table:
        texts = batch["text"].combine_chunks()
        keys = get_distinct_keys(texts)
        levels, _ = arrays.from_binary(
            responses.sort_by("shard")["words"].combine_chunks(), np.uint8
        )
        scores = smoothing.log10_probabilities(
            texts, lambda query_keys: levels[keys.searchsorted(query_keys)]
        )
        return pa.table({"doc_id": batch["doc_id"], "score": scores})

    # Use batch -1 so that each shard's filter data sorts before its lookup requests.
    messages = (
        model.filter.withColumn("batch", F.lit(-1))
        .unionByName(group_by_batch().applyInArrow(build_requests, _MESSAGE))
        .repartition("shard")
        .sortWithinPartitions("shard", "batch")
    )
    responses = map_stream(messages, _serve_shard_lookups, _MESSAGE, weigh="words")
    return (
        group_by_batch()
        .cogroup(responses.groupBy("batch"))
        .applyInArrow(score_batch, _SCORES_SCHEMA)
    )


def _serve_shard_lookups(chunks: BatchIterator) -> Iterator[ColumnBatch]:
    current_shard = None
    for shard, messages in groups(chunks, "shard"):
        if shard != current_shard:
            n_filter_rows = int(messages["batch"][0].as_py() < 0)
            words, _ = arrays.from_binary(messages["words"][:n_filter_rows], np.uint64)
            counts = BloomCounts(words, np.array([0, len(words)]))
            current_shard = shard
            messages = messages[n_filter_rows:]
        keys, offsets = arrays.from_binary(messages["words"], np.uint64)
        levels = arrays.to_binary(counts.levels(keys), offsets)
        yield {"shard": messages["shard"], "batch": messages["batch"], "words": levels}
