"""Queries that run each operator with production settings on a data directory's `documents` table.

Results are manifests, containing digests and checksums instead of the texts and token ids.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.llm import arrays
from assayframe.llm.decontamination import flag_contaminated
from assayframe.llm.documents import prepare_corpus
from assayframe.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from assayframe.llm.jaccard_join import jaccard_join
from assayframe.llm.language_model import score_texts, train_language_model
from assayframe.llm.packing import pack_documents
from assayframe.llm.quality import fit_quality_model, score_quality
from assayframe.llm.substring_dedup import remove_repeated_passages
from assayframe.llm.token_counts import count_tokens
from assayframe.llm.token_store import read_tokens, write_tokens
from assayframe.llm.tokenizer import Tokenizer
from assayframe.llm.toxicity import fit_toxicity_model, score_toxicity
from assayframe.llm.unigrams import score_unigrams
from assayframe.sources.parquet import parquet_scan
from assayframe.sources.scratch import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 512

# Minimum score for a classifier to predict label 1.
DECISION_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` (`doc_id`, `quality`, `toxic`) or `benchmark` table."""
    return parquet_scan(spark, f"{data_dir}/{table}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of `labels` in the (`doc_id`, `label`) schema the classifiers expect."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical document id and the digest of its normalised text."""
    docs = read_corpus_table(spark, data_dir)
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("text_sha256")
    digests = prepare_corpus(docs).select("doc_id", digest)
    return find_exact_duplicates(docs).drop("identity").join(digests, "doc_id")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return word counts and a digest of each cleaned text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir), window=35)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and matches (3-word shingles, Jaccard >= 0.9)."""
    docs = read_corpus_table(spark, data_dir)
    return jaccard_join(docs, shingle_words=3, threshold=0.9)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=5)
    model = train_language_model(docs.filter(~held_out))
    scores = score_unigrams(docs, model.vocabulary).join(
        score_texts(docs, model), "doc_id"
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.unigrams.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache: str | None = None
) -> DataFrame:
    """Count each document's tokens, creating a new cache if no `cache` path is given."""
    docs = read_corpus_table(spark, data_dir)
    tokenizer = Tokenizer.load(BYTE_TOKENIZER)
    counts = count_tokens(
        docs, tokenizer, cache or scratch_path(spark, "token-count-cache")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all token ids to a token store and return a manifest of its contents."""

    @F.arrow_udf("bigint")
    def compute_checksum(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().to_numpy().astype("<u4")
        offsets = arrays.counts_to_offsets(ids.value_lengths().to_numpy())
        return pa.array(
            [zlib.crc32(flat_ids[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    path = output or scratch_path(spark, "token-store")
    write_tokens(
        read_corpus_table(spark, data_dir), Tokenizer.load(WORD_TOKENIZER), path, END_ID
    )
    return (
        read_tokens(spark, path)
        .withColumn("ids_crc32", compute_checksum("ids"))
        .drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in packed sequences that preserve the source mix."""
    return build_packing_manifest(read_corpus_table(spark, data_dir)).drop("ids")


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack `docs` into sequences and return each segment with its token ids and their checksum."""
    segments = pack_documents(
        docs, Tokenizer.load(BYTE_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    span_cols = ("doc_id", "start", "length")
    position_cols = ("sequence_id", "offset")
    return segments.select(
        *span_cols, checksum, "doc_tokens", *position_cols, "source", "ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    scores = score_toxicity(docs, model)
    return _select_predictions(scores, held_out, F.size("passages").alias("n_passages"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from the benchmark."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _select_predictions(
    scores: DataFrame, held_out: Column, *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )
