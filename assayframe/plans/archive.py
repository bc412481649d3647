"""Jobs for an earlier release's datasets, unioned into a table with `dataset_name` and `row_id`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import (
    HUMAN,
    LABEL_COLUMN_ALIASES,
    SMILES,
    SMILES_COLUMN_ALIASES,
    UNKNOWN,
)
from assayframe.functions.numeric import finite_or_null
from assayframe.operators.graphs import (
    attach_graphs,
    graph_json,
    parse_structures,
    audit_structures,
)
from assayframe.operators.ordering import top_k_rows
from assayframe.operators.partitioning import lookup_join, spread
from assayframe.operators.profile import distinct_values, value_counts
from assayframe.operators.projection import resolve_columns
from assayframe.operators.statistics import SUMMARY, describe_groups
from assayframe.plans.dataset import VARIANTS
from assayframe.sources.parquet import parquet_sink
from assayframe.sources.scratch import create_literal_df, materialize

EXPECTED_DATASETS = tuple(variant.name for variant in VARIANTS)


def normalize_column_names(dataset: DataFrame) -> DataFrame:
    """Rename the structure column to `canonical_smiles` and the label column to `target`."""
    return resolve_columns(
        dataset, {SMILES: SMILES_COLUMN_ALIASES, "target": LABEL_COLUMN_ALIASES}
    )


def audit_archive(
    archive: DataFrame, expected: Sequence[str] = EXPECTED_DATASETS
) -> DataFrame:
    """Report nulls, invalid structures and label statistics per expected or present dataset."""
    df = normalize_column_names(archive)
    label = F.col("target")
    counts_df = (
        audit_structures(spread(df, "row_id"))
        .groupBy("dataset_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(SMILES)).alias("null_smiles"),
            F.count_if(F.isnull("meta_organism")).alias("null_organisms"),
            F.count(F.when(F.col("status") != "valid", F.col(SMILES))).alias(
                "invalid_structures"
            ),
            F.count_if(label.isNull() | F.isnan(label)).alias("missing_labels"),
            F.count_if(F.abs(label) == float("inf")).alias("infinite_labels"),
        )
    )
    stats_df = describe_groups(
        df.withColumn("target", finite_or_null(label)), "dataset_name", "target"
    )
    expected_rows = [(name, True) for name in expected]
    expected_df = create_literal_df(
        archive.sparkSession, expected_rows, "dataset_name string, wanted boolean"
    )
    status = (
        F.when(F.isnull("wanted"), "unexpected")
        .when(F.isnull("row_count"), "missing")
        .otherwise("ok")
    )
    return (
        counts_df.join(stats_df.select("dataset_name", *SUMMARY), "dataset_name")
        .join(expected_df, "dataset_name", "full")
        .select(
            "dataset_name", status.alias("status"), *counts_df.columns[1:], *SUMMARY
        )
        .fillna(0, counts_df.columns[1:])
    )


def audit_organism_scope(archive: DataFrame) -> DataFrame:
    """Count and classify the organisms in each human dataset, skipping datasets that list none."""
    human_df = archive.filter(F.col("dataset_name").contains("human"))
    organism = F.col("meta_organism")
    names_df = distinct_values(human_df.filter(organism.isNotNull()), "dataset_name")
    counts_df = value_counts(human_df, "dataset_name", "meta_organism", dropna=False)
    classification = (
        F.when(organism == HUMAN, "human")
        .when(organism != UNKNOWN, "foreign")
        .otherwise("unknown")
    )
    return lookup_join(
        counts_df,
        materialize(names_df, "datasets"),
        "dataset_name",
        "left_semi",
        ["meta_organism"],
    ).withColumn("verdict", classification)


def preview_archive(
    archive: DataFrame, num_rows: int = 6, max_graph_chars: int = 200
) -> DataFrame:
    """Return the first rows of each dataset, valid or not, with truncated graph JSON."""
    head_df = top_k_rows(
        normalize_column_names(archive), ["row_id"], num_rows, by=["dataset_name"]
    )
    return graph_json(parse_structures(head_df)).select(
        "dataset_name",
        "place",
        "row_id",
        F.col(SMILES).alias("smiles"),
        finite_or_null(F.col("target")).alias("label"),
        F.isnotnull("graph_data").alias("is_valid"),
        F.substring("graph_data", 1, max_graph_chars).alias("graph_start"),
    )


def compare_dataset_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per structure in either version, with its row count and mean label in each."""

    def select_labels(dataset: DataFrame, label_col: str) -> DataFrame:
        df = normalize_column_names(dataset).select(
            SMILES, finite_or_null(F.col("target"))
        )
        return df.toDF("smiles", label_col).dropna()

    old_count = F.count("old")
    new_count = F.count("new")
    presence = (
        F.when(new_count == 0, "old_only")
        .when(old_count == 0, "new_only")
        .otherwise("both")
    )
    return (
        select_labels(old_df, "old")
        .unionByName(select_labels(new_df, "new"), allowMissingColumns=True)
        .groupBy("smiles")
        .agg(
            presence.alias("presence"),
            old_count.alias("old_rows"),
            new_count.alias("new_rows"),
            F.avg("old").alias("old_label"),
            F.avg("new").alias("new_label"),
        )
    )


def upgrade_archive(archive: DataFrame, output_dir: str) -> DataFrame:
    """Add graphs to the valid rows and write them to `datasets`, partitioned by dataset.

    The `dropped` table records the dropped row count per dataset. Returns the written rows.
    """
    labelled_df = normalize_column_names(archive).filter(
        finite_or_null(F.col("target")).isNotNull()
    )
    upgraded_df = attach_graphs(labelled_df, spread_by=["row_id"]).select(
        "row_id", "dataset_name", SMILES, "target", "graph_data"
    )
    # Use a hash as the partition value when the dataset name is not a safe directory name.
    name = F.col("dataset_name")
    partition_value = F.when(name.rlike(r"\A[\w.-]{1,100}\z"), name).otherwise(
        F.sha2(name, 256)
    )
    output_df = upgraded_df.withColumn("dataset", partition_value)
    written_df = parquet_sink(output_df, f"{output_dir}/datasets", ["dataset"]).drop(
        "dataset"
    )

    written_counts = value_counts(written_df, "dataset_name").withColumnRenamed(
        "row_count", "rows_kept"
    )
    dropped_counts = (
        value_counts(archive, "dataset_name")
        .join(written_counts, "dataset_name", "left")
        .fillna(0)
        .withColumn("rows_dropped", F.col("row_count") - F.col("rows_kept"))
    )
    parquet_sink(dropped_counts, f"{output_dir}/dropped")
    return written_df
