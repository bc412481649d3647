"""Queries that build, publish and describe the training datasets."""

from collections.abc import Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.defaults import (
    CATEGORICAL_COLUMNS,
    DESCRIPTORS,
    LABEL,
    LABEL_BINS,
    PRUNING_CANDIDATES,
    IS_PARSEABLE,
    REPLICATE_KEYS,
    SMILES,
)
from assayframe.functions.numeric import snap_to_zero
from assayframe.operators import graphs
from assayframe.operators.chemistry import checked_documents
from assayframe.operators.distributions import histogram
from assayframe.operators.encoding import get_active_indicators
from assayframe.operators.features import (
    get_feature_columns,
    fit_encoding,
    fit_features,
)
from assayframe.operators.scopes import UNFILTERED_SCOPE, SCOPES, Scope, for_each_scope
from assayframe.operators.statistics import SUMMARY, describe_numeric
from assayframe.plans import audit, exploration, runs
from assayframe.plans.dataset import build_dataset
from assayframe.queries import inputs
from assayframe.sources.scratch import materialize, scratch_path
from assayframe.sources.tables import read_source_tables, read_table

DEFAULT_RUN_TIME = datetime(2025, 4, 1, 6, 30, tzinfo=timezone.utc)


def build_dataset_with_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dataset of human targets with graphs, descriptors and one-hot indicators."""
    return to_fixed_schema(_build_dataset(spark, data_dir, output))


def build_egfr_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the human EGFR dataset with graphs, descriptors and one-hot indicators."""
    return to_fixed_schema(_build_dataset(spark, data_dir, output, target="EGFR"))


def build_dataset_graph_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dataset of all targets with only structure, label and graph."""
    return _build_dataset(
        spark, data_dir, output, organism_scope="ALL", feature_mode="GRAPH_ONLY"
    )


def build_checked_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the graph-only dataset of all targets from graphs that pass chemical validation."""
    options = {
        "organism_scope": "ALL",
        "feature_mode": "GRAPH_ONLY",
        "graphs": checked_documents,
    }
    return _build_dataset(spark, data_dir, output, **options)


def graph_content_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph-only dataset and profile the elements, charges and bond types in its graphs."""
    return graphs.profile_graph_content(build_dataset_graph_only(spark, data_dir))


def build_all_variants(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write all eight variants to a dated run folder and summarize each written dataset."""
    root = output or scratch_path(spark, "datasets")
    results = runs.build_variants(read_source_tables(spark, data_dir), root, run_time)
    return audit.summarize_datasets(spark, {r.variant.name: r.rows for r in results})


def build_checked_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write all variants from validated graphs of the deposited structures and count rejected rows."""
    deposited_df = read_table(spark, data_dir, "deposited_structures")
    tables = graphs.with_deposited_structures(
        read_source_tables(spark, data_dir), deposited_df
    )
    root = output or scratch_path(spark, "datasets")
    return runs.summarize_graph_results(
        runs.build_variants(tables, root, run_time, graphs=checked_documents)
    )


def publish_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write all eight variants and return the run manifest."""
    root = output or scratch_path(spark, "datasets")
    return runs.publish_run(read_source_tables(spark, data_dir), root, run_time)


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label and descriptor statistics that are published with the full dataset."""
    df = _build_numeric_variants(spark, data_dir, [UNFILTERED_SCOPE])["all_meta"]
    stats_df = describe_numeric(
        df, [c for c in ("target", *DESCRIPTORS) if c in df.columns]
    )
    return stats_df.withColumns({name: snap_to_zero(F.col(name)) for name in SUMMARY})


def variant_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric column of the four datasets with metadata."""
    return audit.column_statistics(_build_numeric_variants(spark, data_dir, SCOPES))


def variant_label_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the dataset labels for each scope."""
    curated_df = inputs.materialize_curated(
        spark, data_dir, "scope", IS_PARSEABLE, LABEL, scopes=SCOPES
    )
    labels_df = curated_df.filter(IS_PARSEABLE)
    return histogram(labels_df, LABEL, LABEL_BINS, by="scope").withColumnRenamed(
        "mean", "mean_label"
    )


def organism_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the organism distribution of each dataset with metadata from its one-hot columns."""

    def encode(rows: DataFrame) -> DataFrame:
        return fit_encoding(rows).transform(rows.filter(IS_PARSEABLE))

    curated_df = inputs.materialize_curated(
        spark, data_dir, "scope", IS_PARSEABLE, *CATEGORICAL_COLUMNS, scopes=SCOPES
    )
    variants = {
        f"{scope}_meta": df for scope, df in for_each_scope(curated_df, encode).items()
    }
    return audit.summarize_organisms(variants).withColumnRenamed(
        "dataset_name", "variant"
    )


def dump_to_model_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean, scale and encode the raw export, and write it as a table for modelling."""
    folder = output or scratch_path(spark, "model-table")
    df = exploration.build_model_table(inputs.dump(spark, data_dir), folder)
    return df.select(
        *REPLICATE_KEYS, "registry_id", SMILES, LABEL, *_fixed_feature_columns(df)
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all exploratory analysis reports for the raw export and return the summary metrics."""
    measurements = materialize(inputs.dump(spark, data_dir), "dump")
    return exploration.profile_dataset(
        measurements, output or scratch_path(spark, "exploration")
    )


def to_fixed_schema(rows: DataFrame) -> DataFrame:
    """Project a dataset with metadata onto a fixed schema, independent of pruning and encoding."""
    return rows.select(
        SMILES, "target", "graph_data", "registry_id", *_fixed_feature_columns(rows)
    )


def _build_dataset(
    spark: SparkSession, data_dir: str, output: str | None, **choices: Any
) -> DataFrame:
    path = output or scratch_path(spark, "dataset")
    return build_dataset(read_source_tables(spark, data_dir), path, **choices).rows


def _build_numeric_variants(
    spark: SparkSession, data_dir: str, scopes: Sequence[Scope]
) -> dict[str, DataFrame]:
    """Build only the numeric columns of the datasets with metadata, skipping graph construction."""

    def build_features(rows: DataFrame) -> DataFrame:
        features_df = fit_features(rows).transform(rows.filter(IS_PARSEABLE))
        return features_df.select(
            F.col(LABEL).alias("target"), *get_feature_columns(features_df)
        )

    columns = "scope", LABEL, IS_PARSEABLE, *CATEGORICAL_COLUMNS, *PRUNING_CANDIDATES
    curated_df = inputs.materialize_curated(spark, data_dir, *columns, scopes=scopes)
    return {
        f"{name}_meta": df
        for name, df in for_each_scope(curated_df, build_features, scopes).items()
    }


def _fixed_feature_columns(rows: DataFrame) -> list[Column]:
    """Return feature columns whose schema does not depend on the data.

    Pruned descriptors are null, and each one-hot group becomes the name of its active indicator.
    """

    def descriptor_or_null(name: str) -> Column:
        data_type = "int" if name in ("hba", "num_ro5_violations") else "double"
        return (
            F.col(name)
            if name in rows.columns
            else F.lit(None).cast(data_type).alias(name)
        )

    return [*map(descriptor_or_null, DESCRIPTORS), *get_active_indicators(rows)]
