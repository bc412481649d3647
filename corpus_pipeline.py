"""Five-stage pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first so that deduplication cannot drop a clean document in favour of a
toxic near-duplicate. Exact deduplication runs before near-duplicate removal because it is cheaper.
Each stage's output is materialized as Parquet and read by the next.
"""

from pyspark.sql import DataFrame, SparkSession

from assayframe.llm.decontamination import drop_contaminated
from assayframe.llm.exact_dedup import drop_exact_duplicates
from assayframe.llm.jaccard_join import drop_near_duplicates
from assayframe.llm.queries import (
    DECISION_THRESHOLD,
    build_packing_manifest,
    read_corpus_table,
    read_labels,
)
from assayframe.llm.toxicity import drop_toxic, fit_toxicity_model
from assayframe.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents in `sf_dir` and drop those it flags."""
    labels = read_labels(spark, sf_dir, "toxic")
    model = fit_toxicity_model(read_corpus_table(spark, sf_dir), labels)
    return drop_toxic(docs, model, DECISION_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the first in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into full-length sequences and return the segments with their token IDs."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packing manifest."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
