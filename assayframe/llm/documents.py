"""Prepare documents and labels as input for the operators."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayframe.operators.partitioning import spread
from assayframe.sources.scratch import materialize, temporary_scratch


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each non-null `doc_id`, preserving all columns.

    Duplicate ids are rare, so they are checked for first by shuffling only the ids.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if (valid_docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0) <= 1:
        return valid_docs
    id_window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    rows = valid_docs.select(F.struct("*").alias("row"))
    ranked = rows.withColumn("place", F.row_number().over(id_window))
    return ranked.filter("place = 1").select("row.*")


def select_texts(unique_docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` and `text` from deduplicated documents, replacing null text with ''."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return spread(unique_docs.select(doc_id, text, *extra_cols), "doc_id")


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by id and return `doc_id` and `text`, replacing null text with ''."""
    return select_texts(deduplicate_by_id(docs.select("doc_id", "text")))


def drop_documents(
    docs: DataFrame, find_ids: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop the documents whose ids `find_ids` selects from the corpus, preserving all columns.

    The ids are materialized first, and intermediate scratch data is deleted. This gives Spark
    accurate size statistics, so no text is shuffled if the ids are small enough to broadcast.
    """
    unique_docs = deduplicate_by_id(docs)
    outer_context = copy_context()
    with temporary_scratch(docs.sparkSession):
        drop_ids = outer_context.run(
            materialize,
            find_ids(select_texts(unique_docs)).select("doc_id"),
            "unwanted",
        )
    return unique_docs.join(
        drop_ids, unique_docs["doc_id"] == drop_ids["doc_id"], "left_anti"
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows of `doc_id` and `label`, deterministically by id hash.

    Labels other than 0 or 1 are ignored. If an id has both, 1 takes precedence.
    """
    is_valid_label = F.col("label").try_cast("double").isin(0, 1)
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & is_valid_label)
    labels_by_id = valid_labels.groupBy(
        F.col("doc_id").cast("bigint").alias("doc_id")
    ).agg(F.max(F.col("label").cast("int")).alias("label"))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    # Pre-filter so that tasks don't each send `max_rows` rows to the task that applies the limit.
    candidates = labels_by_id.filter(
        sample_key < 2 * max_rows / max(labels_by_id.count(), 1)
    )
    return materialize(
        candidates.orderBy(sample_key, "doc_id").limit(max_rows), "labels"
    )
