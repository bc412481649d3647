"""Document quality classifier using an SVM with naive Bayes features (Wang and Manning, 2012).

Documents are represented as binary features: hashed n-grams of words and word shapes. Each feature
is scaled by its log-count ratio between the two classes, and a linear model with hinge loss is
fitted to these vectors by dual coordinate descent (Hsieh et al., 2008).
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayframe.llm import arrays
from assayframe.llm.calibration import Sigmoid
from assayframe.llm.documents import prepare_corpus, sample_labels
from assayframe.llm.tasks import ColumnBatch, map_chunks
from assayframe.llm.words import RollingHash, Words, split_words
from assayframe.sources.scratch import materialize

_FEATURE_BITS = 21
_NUM_FEATURES = 2**_FEATURE_BITS
_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3)
_MAX_REPEAT_COUNT = 7

# Minimum document frequency. Rarer features overfit to individual documents.
_LEAST_DOCUMENTS, _LEAST_SHARE = 3, 0.002
_NUM_FOLDS = 3
_MAX_EPOCHS, _TOLERANCE = 30, 0.05

# Word shapes map ASCII letters to "a" or "A" by case, digits to "0", and non-ASCII bytes to "a".
_CHAR_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """NBSVM model with a log-count ratio and a weight per feature. Its size is fixed at 16 MB."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: Sigmoid = Sigmoid(3, 0)

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the signed margin of each document's scaled, L2-normalised feature vector."""
        num_rows = len(offsets) - 1
        values = self.ratios[features]
        row_indices = arrays.counts_to_row_indices(np.diff(offsets))
        norms = np.sqrt(np.bincount(row_indices, values**2, num_rows))
        dot_products = np.bincount(
            row_indices, values * self.weights[features], num_rows
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_indicators: int = 10_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Fit the model to `labels` (`doc_id`, `label`), where 1 is high quality and 0 is low quality.

    The solver is sequential, so it trains on a sample selected by a hash of `doc_id`, limited to
    `max_rows` whole documents and `max_indicators` features in total. Scores are calibrated on
    margins from 3-fold cross-validation. Null labels are ignored. With no labels, all scores are 0.5.
    """

    def featurize(chunk: pa.RecordBatch) -> ColumnBatch:
        features = arrays.to_binary(*_extract_features(chunk["text"]))
        return {
            "doc_id": chunk["doc_id"],
            "label": chunk["label"],
            "features": features,
        }

    labelled = prepare_corpus(docs).join(
        F.broadcast(sample_labels(labels, max_rows)), "doc_id"
    )
    examples = map_chunks(
        labelled, featurize, "doc_id bigint, label int, features binary"
    )
    examples = materialize(examples, "quality-examples")
    running_total = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    feature_counts = examples.select(
        "doc_id", (F.octet_length("features") / 4).alias("size")
    )
    sampled_ids = feature_counts.withColumn("so_far", running_total).filter(
        F.col("so_far") <= max_indicators
    )
    sample = (
        examples.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )

    rows = [
        np.frombuffer(features.as_buffer(), np.int32) for features in sample["features"]
    ]
    targets = sample["label"].to_numpy()
    fold_ids = np.arange(len(rows)) % _NUM_FOLDS
    margins = np.zeros(len(rows))
    for held_out in (fold_ids == fold for fold in range(min(_NUM_FOLDS, len(rows)))):
        model = _fit_nbsvm(
            [rows[i] for i in np.flatnonzero(~held_out)], targets[~held_out], cost
        )
        validation_rows = [rows[i] for i in np.flatnonzero(held_out)]
        offsets = arrays.counts_to_offsets([len(row) for row in validation_rows])
        margins[held_out] = model.margins(np.concatenate(validation_rows), offsets)
    model = _fit_nbsvm(rows, targets, cost)
    return replace(model, calibration=model.calibration.refit(margins, targets))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the whole document is high quality.

    Null or empty texts have no features and are scored from the bias alone. Rows with a null
    `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> ColumnBatch:
        margins = broadcast_model.value.margins(*_extract_features(chunk["text"]))
        return {
            "doc_id": chunk["doc_id"],
            "score": broadcast_model.value.calibration(margins),
        }

    return map_chunks(prepare_corpus(docs), score_chunk, "doc_id bigint, score double")


def solve_svm_dual(
    rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising |w|^2/2 + cost * hinge loss on (indices, values) rows.

    Each coordinate descent step optimises one row's dual variable within [0, cost]. The bias is
    modelled as the weight of an extra feature with constant value 1.
    """
    weights = np.zeros(size)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [values @ values + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = signs[i] * (weights[indices] @ values + bias) - 1
            delta = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if delta:
                max_violation = max(max_violation, abs(gradient))
                duals[i] += delta
                weights[indices] += delta * signs[i] * values
                bias += delta * signs[i]
        if max_violation < _TOLERANCE:
            break
    return weights, float(bias)


def _fit_nbsvm(rows: list[np.ndarray], labels: np.ndarray, cost: float) -> QualityModel:
    counts = np.zeros((2, _NUM_FEATURES), np.int32)
    for features, label in zip(rows, labels):
        counts[label, features] += 1
    is_selected = counts.sum(axis=0) >= max(_LEAST_DOCUMENTS, _LEAST_SHARE * len(rows))
    smoothed = counts[:, is_selected] + 1.0
    negative_probs, positive_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    ratios[is_selected] = np.log(positive_probs / negative_probs)

    compact_indices = np.cumsum(is_selected, dtype=np.int32) - 1

    def vectorize(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = features[is_selected[features]]
        return compact_indices[features], ratios[features] / (
            np.linalg.norm(ratios[features]) or 1
        )

    weights = np.zeros(_NUM_FEATURES, np.float32)
    weights[is_selected], bias = solve_svm_dual(
        list(map(vectorize, rows)), 2.0 * labels - 1, is_selected.sum(), cost
    )
    return QualityModel(ratios, weights, bias)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array, with per-text offsets."""
    words = split_words(texts)
    tokens = words.fingerprints()
    doc_prefixes = arrays.counts_to_row_indices(words.counts) << _FEATURE_BITS
    feature_keys = []
    for stream, orders in (
        (tokens, _WORD_ORDERS),
        (_extract_word_shapes(words, tokens, doc_prefixes), _SHAPE_ORDERS),
    ):
        rolling_hash = RollingHash(stream)
        for order in orders:
            ngram_starts = words.windows(order)
            features = arrays.hash_to_bucket(
                rolling_hash.fingerprints(ngram_starts, order), _NUM_FEATURES
            )
            feature_keys.append(doc_prefixes[ngram_starts] | features)
    distinct_keys = arrays.sorted_distinct(np.concatenate(feature_keys))
    offsets = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return (distinct_keys & (_NUM_FEATURES - 1)).astype(np.int32), offsets


def _extract_word_shapes(
    words: Words, tokens: np.ndarray, doc_prefixes: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last character classes and its consecutive repeat count.

    Shapes let the model generalise capitalisation, symbol and repetition patterns to unseen words.
    """
    run_lengths = np.diff(arrays.find_run_offsets(tokens, doc_prefixes))
    repeat_counts = arrays.ranges(np.zeros_like(run_lengths), run_lengths).clip(
        max=_MAX_REPEAT_COUNT
    )
    first_shape = _CHAR_SHAPE_TABLE[words.data[words.starts]]
    last_shape = _CHAR_SHAPE_TABLE[words.data[words.ends - 1]]
    return arrays.mix64(repeat_counts << 16 | first_shape << 8 | last_shape)
