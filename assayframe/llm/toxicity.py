"""Toxic passage detection using maximal scoring segments.

Each term is scored by its log-odds in toxic versus clean documents, under a Dirichlet prior. One
linear scan finds all maximal segments of these scores (Ruzzo and Tompa, 1999). In clean text the
top segment score follows an extreme value distribution (Karlin and Altschul, 1990), which gives a
segment's surprisal for a text of that length. A document's evidence is based on the total surprisal
of its significant segments, so a long text neither dilutes a short insult nor is penalized for
chance matches.

Each text is scanned twice, with a separate null distribution per scan. The sharp scan scores only
well-supported toxic terms and links them across other words. The broad scan uses every term's
log-odds, positive or negative, so it finds passages whose words are individually too rare to be
informative. In a single scan, noise from the many weak terms would mask the few strong ones.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.llm import arrays
from assayframe.llm.calibration import Sigmoid
from assayframe.llm.documents import prepare_corpus, drop_documents, sample_labels
from assayframe.llm.tasks import ColumnBatch, map_chunks
from assayframe.llm.words import RollingHash, Words, split_terms
from assayframe.sources.scratch import materialize

_STEM_BYTES = 6

# Document pseudocount added to each term, split between the classes in proportion to their sizes.
_PRIOR_DOCUMENTS = 4.0
# Minimum log-likelihood ratio, against class independence, for a term to count in the sharp scan.
_MIN_SUPPORT = 8.0
# Gap penalty for every other term. It determines how long a gap must be to end a passage.
_NEUTRAL_SCORE = -0.02
_SIGNIFICANCE_LEVEL = 0.05

_SHINGLE_WORDS = 5
_NUM_MINHASHES = 32
# Two texts are near-duplicates if at least this fraction of their MinHash values match.
_NEAR_DUPLICATE_THRESHOLD = 0.75

_SCORES_SCHEMA = (
    "doc_id bigint, score double, "
    "passages array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted term and stem fingerprints with their per-class document frequencies."""

    terms: np.ndarray
    counts: np.ndarray
    class_sizes: tuple[int, int]

    def scores(
        self, words: Words, holdout_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the log-odds of each word, or its stem, for the sharp and broad scans.

        With `holdout_labels`, each text is excluded from its own class's counts (leave-one-out).
        """
        holdout_counts = np.zeros((1, 2)) if holdout_labels is None else np.eye(2)
        table_idx = (
            0 if holdout_labels is None else np.repeat(holdout_labels, words.counts)
        )

        def lookup_scores(tokens: np.ndarray) -> np.ndarray:
            codes, distinct = arrays.factorize(tokens)
            counts = (self._counts_of(distinct) - holdout_counts[:, None]).reshape(
                -1, 2
            )
            return self._log_odds(counts).take(
                table_idx * len(distinct) + codes, axis=1
            )

        sharp, broad, support = zip(
            *map(lookup_scores, _extract_terms_and_stems(words))
        )
        return np.maximum(*sharp), np.where(support[0] >= support[1], *broad)

    def _counts_of(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.terms):
            return np.zeros((len(terms), 2))
        idx = np.searchsorted(self.terms, terms).clip(max=len(self.terms) - 1)
        return self.counts[idx] * (self.terms[idx] == terms)[:, None]

    def _log_odds(self, counts: np.ndarray) -> np.ndarray:
        """Return each term's sharp score, broad score and support."""
        counts = counts.T.clip(min=0, order="C")
        priors = _compute_class_priors(self.class_sizes)[:, None]
        log_clean, log_toxic = np.log(counts / priors + _PRIOR_DOCUMENTS)
        expected = counts.sum(axis=0).clip(min=1) * priors
        support = (counts * np.log(counts.clip(min=1) / expected)).sum(axis=0)
        is_toxic_term = (support >= _MIN_SUPPORT) & (log_toxic - log_clean > 1)
        scores = np.where(
            [is_toxic_term, counts.any(axis=0)], log_toxic - log_clean, _NEUTRAL_SCORE
        )
        return np.vstack([scores, support])


@dataclass(frozen=True)
class Gumbel:
    """Null distribution of segment scores.

    A clean text of n terms is expected to have `rate * n * exp(-decay * s)` segments scoring at
    least s.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_terms: int) -> "Gumbel":
        """Fit by maximum likelihood to the upper half of the segment scores from clean texts.

        One pseudo-observation shrinks the decay toward 1, its theoretical value for true log-odds.
        """
        threshold = np.median(scores) if len(scores) else 0.0
        excess = np.append(scores[scores >= threshold] - threshold, 1.0)
        decay = min(1 / excess.mean(), 1.0)
        return cls(
            len(excess) * math.exp(decay * threshold) / (n_terms + 1), float(decay)
        )

    def surprise(self, scores: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """Return the negative log of the expected segment count (E-value) in a clean text."""
        return self.decay * scores - np.log(self.rate * n_terms)


@dataclass(frozen=True)
class ToxicityModel:
    """Term scores, null distributions for both scans, and the evidence-to-score calibration."""

    lexicon: Lexicon
    chance: Gumbel
    calibration: Sigmoid
    broad_chance: Gumbel
    clean_terms: int

    def broad_surprise(self, scores: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """Return the surprisal of broad segments.

        Rare words occur in clusters, so significance is tested against all clean training text.
        """
        return self.broad_chance.surprise(scores, n_terms + self.clean_terms + 1)

    def evidence(
        self,
        sharp_scores: np.ndarray,
        text_idx: np.ndarray,
        max_broad: np.ndarray,
        n_terms: np.ndarray,
    ) -> np.ndarray:
        """Return each text's evidence from its sharp segments or its top broad segment.

        Takes the maximum rather than the sum, because both scans cover the same words.
        """
        n_texts = len(n_terms)
        return np.maximum(
            _compute_evidence(
                self.chance.surprise(sharp_scores, n_terms[text_idx]), text_idx, n_texts
            ),
            _compute_evidence(
                self.broad_surprise(max_broad, n_terms), np.arange(n_texts), n_texts
            ),
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 200_000
) -> ToxicityModel:
    """Fit the model to `labels` (`doc_id`, `label`), where 1 is toxic and 0 is clean.

    Trains on at most `max_rows` whole documents, sampled by a hash of the id, and keeps all their
    terms. Documents with the same label that share about 75% of their five-word shingles are
    deduplicated. Calibration uses leave-one-out scores. Null labels are ignored. A model trained
    without toxic examples finds no passages.
    """
    corpus = prepare_corpus(docs)
    sample_df = _deduplicate_labelled(
        corpus.join(F.broadcast(sample_labels(labels, max_rows)), "doc_id")
    )
    labelled_df = corpus.join(F.broadcast(sample_df), "doc_id")
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(
        _fit_lexicon(labelled_df, sample_df)
    )

    def score_leave_one_out(chunk: pa.RecordBatch) -> ColumnBatch:
        words = split_terms(chunk["text"])
        sharp, broad = lexicon_bc.value.scores(words, chunk["label"].to_numpy())
        first, _, scores = _find_segments(words, sharp)
        return {
            "label": chunk["label"],
            "n_terms": words.counts,
            "scores": arrays.to_binary(scores, np.searchsorted(first, words.bounds)),
            "best": _max_segment_scores(words, broad),
        }

    schema = "label int, n_terms bigint, scores binary, best double"
    holdout_results = map_chunks(labelled_df, score_leave_one_out, schema).toArrow()
    label, n_terms, max_broad = (
        holdout_results[name].to_numpy() for name in ("label", "n_terms", "best")
    )
    scores, offsets = arrays.from_binary(
        holdout_results["scores"].combine_chunks(), np.float64
    )
    text_idx = arrays.counts_to_row_indices(np.diff(offsets))
    n_clean_terms = int(n_terms[label == 0].sum())
    sharp_null_dist = Gumbel.fit(scores[label[text_idx] == 0], n_clean_terms)
    broad_null_dist = Gumbel.fit(max_broad[label == 0], n_clean_terms)
    model = ToxicityModel(
        lexicon_bc.value,
        sharp_null_dist,
        Sigmoid(3, -4),
        broad_null_dist,
        n_clean_terms,
    )
    lexicon_bc.destroy()
    calibration = model.calibration.refit(
        model.evidence(scores, text_idx, max_broad, n_terms), label
    )
    # If almost no texts have evidence, a single clean one can make the fitted slope negative.
    return replace(model, calibration=calibration) if calibration.slope > 0 else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each `doc_id` with its toxicity probability (`score`) and its toxic `passages`.

    A passage spans the character range [`start`, `end`) and has a `p_value` below 0.05. Null or
    empty texts have no passages and get the lowest score. Rows without an id are dropped, and rows
    with the same id are deduplicated.
    """
    return _score_corpus(prepare_corpus(docs), model)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns."""
    is_toxic = F.col("score") >= threshold
    return drop_documents(
        docs, lambda corpus: _score_corpus(corpus, model).filter(is_toxic)
    )


def find_maximal_segments(
    positive_terms: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return all maximal scoring segments as (first, last, score), in linear time.

    Each input is a positive-scoring term: its index and the cumulative sum before and after it. A
    new segment merges back through the nearest segment with a lower starting sum, provided its own
    ending sum is higher than that segment's.
    """
    segments = []
    for last, low, high in positive_terms:
        first, prev_idx = last, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].low >= low:
                prev_idx = segments[prev_idx].lower
            if prev_idx < 0 or segments[prev_idx].high >= high:
                break
            prev_segment = segments[prev_idx]
            del segments[prev_idx:]
            first = prev_segment.first
            low = prev_segment.low
            prev_idx = prev_segment.lower
        segments.append(_Segment(first, last, low, high, prev_idx))
    return [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in segments
    ]


class _Segment(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower: int


def _score_corpus(corpus: DataFrame, model: ToxicityModel) -> DataFrame:
    model_bc = corpus.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        local_model = model_bc.value
        words = split_terms(chunk["text"])
        sharp, broad = local_model.lexicon.scores(words)
        sharp_segments = _find_segments(words, sharp)
        max_broad = _max_segment_scores(words, broad)
        evidence = local_model.evidence(
            sharp_segments[2], words.text_of(sharp_segments[0]), max_broad, words.counts
        )
        # Skip texts whose top broad segment is not significant, since no other segment can be.
        is_significant = (
            _compute_p_values(local_model.broad_surprise(max_broad, words.counts))
            < _SIGNIFICANCE_LEVEL
        )
        broad_segments = _find_segments(
            words, broad * np.repeat(is_significant, words.counts)
        )
        first, last, scores, p_values = _merge_passages(
            _filter_significant_segments(
                words, sharp_segments, local_model.chance.surprise
            ),
            _filter_significant_segments(
                words, broad_segments, local_model.broad_surprise
            ),
        )
        text_idx = words.text_of(first)
        return {
            "doc_id": chunk["doc_id"],
            "score": local_model.calibration(evidence),
            "passages": arrays.to_struct_lists(
                np.searchsorted(first, words.bounds),
                start=words.characters_before(words.starts[first], text_idx),
                end=words.characters_before(words.ends[last], text_idx),
                log_odds=scores,
                p_value=p_values,
            ),
        }

    return map_chunks(corpus, score_chunk, _SCORES_SCHEMA)


def _filter_significant_segments(
    words: Words, segments: tuple, surprisal_fn: Callable
) -> list[np.ndarray]:
    """Return the first word index, last word index, score and p-value of significant segments."""
    first, _, scores = segments
    p_values = _compute_p_values(
        surprisal_fn(scores, words.counts[words.text_of(first)])
    )
    return [values[p_values < _SIGNIFICANCE_LEVEL] for values in (*segments, p_values)]


def _merge_passages(
    sharp: list[np.ndarray], broad: list[np.ndarray]
) -> list[np.ndarray]:
    """Combine the sharp passages with broad ones that do not overlap them, sorted by position."""
    is_disjoint = np.searchsorted(sharp[1], broad[0]) == np.searchsorted(
        sharp[0], broad[1], side="right"
    )
    merged = [
        np.concatenate([sharp_col, broad_col[is_disjoint]])
        for sharp_col, broad_col in zip(sharp, broad)
    ]
    return [values[np.argsort(merged[0])] for values in merged]


def _max_segment_scores(words: Words, scores: np.ndarray) -> np.ndarray:
    """Return the maximum segment score for each text."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    sums_by_text = (
        prefix_sums[start : end + 1] for start, end in pairwise(words.bounds.tolist())
    )
    return np.array(
        [(sums - np.minimum.accumulate(sums)).max() for sums in sums_by_text]
    )


def _find_segments(
    words: Words, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, last word index and score of each text's maximal segments."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    positive_terms = list(
        zip(
            positive_idx.tolist(),
            prefix_sums[positive_idx].tolist(),
            prefix_sums[positive_idx + 1].tolist(),
        )
    )
    offsets = arrays.find_run_offsets(words.text_of(positive_idx)).tolist()
    segments = [
        segment
        for start, end in pairwise(offsets)
        for segment in find_maximal_segments(positive_terms[start:end])
    ]
    first, last, segment_scores = np.array(segments).reshape(-1, 3).T
    return first.astype(np.int64), last.astype(np.int64), segment_scores


def _compute_p_values(surprisal: np.ndarray) -> np.ndarray:
    return -np.expm1(-np.exp(-surprisal))


def _compute_evidence(
    surprisal: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.log1p(
        np.bincount(
            text_idx,
            surprisal * (_compute_p_values(surprisal) < _SIGNIFICANCE_LEVEL),
            n_texts,
        )
    )


def _extract_terms_and_stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return term and stem fingerprints. A stem is a byte prefix, the fallback for rare forms."""
    return words.fingerprints(), ~words.fingerprints(_STEM_BYTES)


def _compute_class_priors(class_sizes: tuple[int, int]) -> np.ndarray:
    return (np.array(class_sizes) + 1) / (sum(class_sizes) + 2)


def _deduplicate_labelled(labelled_df: DataFrame) -> DataFrame:
    """Return one `doc_id` per label and near-duplicate group, with its `size` in distinct terms.

    Otherwise a heavily duplicated toxic text would make all of its words look toxic.
    """

    def compute_signatures(chunk: pa.RecordBatch) -> ColumnBatch:
        words = split_terms(chunk["text"])
        tokens = words.fingerprints()
        text_idx = arrays.counts_to_row_indices(words.counts)
        offsets = np.arange(len(chunk) + 1) * _NUM_MINHASHES
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "sign": arrays.to_binary(_compute_minhashes(words), offsets),
            "size": np.bincount(
                _distinct_tokens_per_text(tokens, text_idx)[1], minlength=len(chunk)
            ),
        }

    hashed_docs = map_chunks(
        labelled_df,
        compute_signatures,
        "doc_id bigint, label int, sign binary, size bigint",
    )
    hashed_docs = hashed_docs.toArrow().sort_by("doc_id")
    signatures, _ = arrays.from_binary(hashed_docs["sign"].combine_chunks(), np.uint32)
    signatures = signatures.reshape(-1, _NUM_MINHASHES)
    is_duplicate = np.zeros(len(hashed_docs), bool)
    for label in 0, 1:
        label_mask = hashed_docs["label"].to_numpy() == label
        is_duplicate[label_mask] = _flag_near_duplicates(signatures[label_mask])
    deduplicated = hashed_docs.drop_columns("sign").take(np.flatnonzero(~is_duplicate))
    return materialize(
        labelled_df.sparkSession.createDataFrame(deduplicated), "toxicity-sample"
    )


def _compute_minhashes(words: Words) -> np.ndarray:
    """Return the concatenated MinHash signatures of all texts, using full-length shingles.

    A text shorter than the shingle size is treated as a single shingle.
    """
    n_shingles = (words.counts - _SHINGLE_WORDS + 1).clip(min=1)
    starts = arrays.ranges(words.bounds[:-1], n_shingles)
    lengths = np.repeat(words.counts.clip(max=_SHINGLE_WORDS), n_shingles)
    shingles = RollingHash(np.append(words.fingerprints(), np.uint64(0))).fingerprints(
        starts, lengths
    )
    offsets = arrays.counts_to_offsets(n_shingles)[:-1]
    multipliers = arrays.mix64(np.arange(_NUM_MINHASHES)) | 1
    minhashes = [
        np.minimum.reduceat(shingles * multiplier, offsets)
        for multiplier in multipliers
    ]
    return np.column_stack(minhashes).astype(np.uint32).ravel()


def _flag_near_duplicates(signatures: np.ndarray) -> np.ndarray:
    """Flag near-duplicates of the first text in each LSH bucket, using bands of two hashes."""
    is_duplicate = np.zeros(len(signatures), bool)
    for band in signatures.view(np.uint64).T:
        _, first, bucket = np.unique(band, return_index=True, return_inverse=True)
        candidates = np.flatnonzero(first[bucket] < np.arange(len(signatures)))
        similarity = (
            signatures[candidates] == signatures[first[bucket[candidates]]]
        ).mean(axis=1)
        is_duplicate[candidates] |= similarity >= _NEAR_DUPLICATE_THRESHOLD
    return is_duplicate


def _distinct_tokens_per_text(
    tokens: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes, distinct = arrays.factorize(tokens)
    pairs = arrays.sorted_distinct(codes.astype(np.int64) << 32 | text_idx)
    return distinct[pairs >> 32], pairs & (2**32 - 1)


def _fit_lexicon(labelled_df: DataFrame, sample_df: DataFrame) -> Lexicon:
    """Compute the per-class document frequency of each term."""

    def count_terms(chunk: pa.RecordBatch) -> ColumnBatch:
        words = split_terms(chunk["text"])
        label = chunk["label"].to_numpy()
        text_idx = np.tile(arrays.counts_to_row_indices(words.counts), 2)
        terms, text_idx = _distinct_tokens_per_text(
            np.concatenate(_extract_terms_and_stems(words)), text_idx
        )
        offsets = arrays.find_run_offsets(terms)
        toxic_counts = np.diff(arrays.counts_to_offsets(label[text_idx])[offsets])
        terms = terms[offsets[:-1]].view(np.int64)
        return {
            "term": terms,
            "clean": np.diff(offsets) - toxic_counts,
            "toxic": toxic_counts,
        }

    size_by_label = dict(sample_df.groupBy("label").sum("size").collect())
    class_sizes = size_by_label.get(0, 0), size_by_label.get(1, 0)
    term_counts = (
        map_chunks(labelled_df, count_terms, "term bigint, clean int, toxic int")
        .groupBy("term")
        .agg(*[F.sum(name).cast("int").alias(name) for name in ("clean", "toxic")])
        .toArrow()
    )
    terms = term_counts["term"].to_numpy().view(np.uint64)
    counts = np.column_stack(
        [term_counts["clean"].to_numpy(), term_counts["toxic"].to_numpy()]
    )
    return Lexicon(np.sort(terms), counts[np.argsort(terms)], class_sizes)
