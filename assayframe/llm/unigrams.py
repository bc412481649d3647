"""Exact token counts and the unigram model built on them, used as a baseline for n-gram models."""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.llm import arrays
from assayframe.llm.documents import prepare_corpus
from assayframe.llm.ngram_counts import NGrams, count_ngrams
from assayframe.llm.tasks import MEGABYTE, ColumnBatch, map_chunks
from assayframe.operators.partitioning import lookup_join
from assayframe.sources.scratch import materialize

Counts = TypeVar("Counts", np.ndarray, Column)

_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, others array<bigint>"


@dataclass(frozen=True)
class UnigramStats:
    """Total and distinct token counts of the training corpus."""

    total: int
    distinct: int

    def probability(self, count: Counts) -> Counts:
        """Return the probability with add-0.5 smoothing, treating all unknown tokens as one."""
        return (count + 0.5) / (self.total + 0.5 * (self.distinct + 1))


@dataclass(frozen=True)
class Vocabulary:
    """The materialized `counts` (`token`, `count`) and a histogram of the counts by bit length."""

    counts: DataFrame
    unigrams: UnigramStats
    magnitudes: dict[int, int]

    def least_count_of_top(self, limit: int) -> int:
        """Return a minimum count that selects at most `limit` tokens."""
        min_count = 1
        while (
            sum(
                n
                for bit_length, n in self.magnitudes.items()
                if 2**bit_length > min_count
            )
            > limit
        ):
            min_count *= 2
        return min_count


def build_vocabulary(corpus: DataFrame, n_shards: int) -> Vocabulary:
    """Count the occurrences of every token in the corpus."""

    def to_batch(_: int, keys: np.ndarray, counts: np.ndarray) -> ColumnBatch:
        return {"token": keys.view(np.int64), "count": counts}

    counts_df = count_ngrams(
        corpus, 1, n_shards, to_batch, "token bigint, count bigint"
    )
    counts_df = materialize(counts_df, "vocabulary")
    bit_length = F.length(F.bin("count"))
    histogram_rows = (
        counts_df.groupBy(bit_length).agg(F.count("*"), F.sum("count")).collect()
    )
    histogram = {bit_length: n_distinct for bit_length, n_distinct, _ in histogram_rows}
    total = sum(occurrences for _, _, occurrences in histogram_rows)
    return Vocabulary(
        counts_df, UnigramStats(total, sum(histogram.values())), histogram
    )


def score_unigrams(
    docs: DataFrame, vocabulary: Vocabulary, max_broadcast: int = 2**20
) -> DataFrame:
    """Return `n_tokens`, the in-vocabulary `n_known` and the exact log10 `base_score` per `doc_id`.

    At most `max_broadcast` of the most frequent tokens are broadcast. Only occurrences of the
    remaining tokens are joined with the stored counts. A null text is scored as just an end token.
    """
    unigrams = vocabulary.unigrams
    is_frequent = F.col("count") >= vocabulary.least_count_of_top(max_broadcast)
    frequent_counts_df = vocabulary.counts.filter(is_frequent)
    counts_bc = docs.sparkSession.sparkContext.broadcast(
        [
            np.append(column.to_numpy(), 0)
            for column in frequent_counts_df.toArrow().sort_by("token").columns
        ]
    )
    pa.default_memory_pool().release_unused()

    def score_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        ngrams, (tokens, counts) = NGrams(chunk["text"], 1), counts_bc.value
        codes, distinct = arrays.factorize(ngrams.keys[0].view(np.int64))
        idx = np.searchsorted(tokens[:-1], distinct)
        count = np.where(tokens[idx] == distinct, counts[idx], 0)
        scores = np.log10(unigrams.probability(count))
        is_known = (count > 0)[codes]
        n_known = ngrams.sum_by_text(is_known.astype(np.int64))
        offsets = arrays.counts_to_offsets(ngrams.n_tokens - n_known).astype(np.int32)
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": ngrams.n_tokens,
            "n_known": n_known,
            "base_score": ngrams.sum_by_text(scores[codes] * is_known),
            "others": pa.ListArray.from_arrays(offsets, distinct[codes[~is_known]]),
        }

    frequent_scores_df = map_chunks(
        prepare_corpus(docs), score_chunk, _PARTIAL_SCORES_SCHEMA, 2 * MEGABYTE
    )
    frequent_scores_df = materialize(frequent_scores_df, "unigram-scores")
    rare_tokens_df = frequent_scores_df.select(
        "doc_id", F.explode("others").alias("token")
    )
    count = F.coalesce("count", F.lit(0))
    rare_counts_df = vocabulary.counts.filter(~is_frequent)
    rare_scores_df = lookup_join(
        rare_tokens_df, rare_counts_df, "token", "left", ["doc_id"]
    ).select(
        "doc_id",
        F.lit(0),
        (count > 0).cast("bigint"),
        F.log10(unigrams.probability(count)),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score")
    ]
    return (
        frequent_scores_df.drop("others")
        .union(rare_scores_df)
        .groupBy("doc_id")
        .agg(*sum_exprs)
    )
