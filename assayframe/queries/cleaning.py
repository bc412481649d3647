"""Queries that convert units, clean measurements and report on rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from assayframe.defaults import LABEL, IS_PARSEABLE, REPLICATE_KEYS
from assayframe.operators import cleaning, yields
from assayframe.operators.flatten import flatten
from assayframe.operators.graphs import with_parseable_flag
from assayframe.operators.partitioning import spread
from assayframe.operators.scopes import SCOPES
from assayframe.plans.curation import curate, prejudge
from assayframe.queries import inputs
from assayframe.sources.parquet import parquet_sink
from assayframe.sources.scratch import scratch_path
from assayframe.sources.tables import read_source_tables, read_table


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert measured values to molar, inferring missing units, and derive potency labels."""
    converted_df = cleaning.convert_units(_read_activities(spark, data_dir))
    return converted_df.select(
        "activity_id", "units_norm", "value_molar", "unit_inferred", LABEL
    )


def unit_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversions, lost and recovered labels, and label differences by measure and unit."""
    return cleaning.summarize_unit_usage(_read_activities(spark, data_dir))


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reliable, exact concentration measurements with their molar value and label."""
    id_cols = "activity_id", "assay_id", "registry_id"
    value_cols = "standard_value", "value_molar", LABEL
    return inputs.clean(spark, data_dir).select(*id_cols, *REPLICATE_KEYS, *value_cols)


def rejected_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a quarantine table of rejected measurements and the cleaning rules they failed."""
    rejected_df = cleaning.rejected_measurements(inputs.view(spark, data_dir))
    return parquet_sink(rejected_df, output or scratch_path(spark, "quarantine"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and removed by each curation stage, per scope."""
    tables = prejudge(with_parseable_flag(read_source_tables(spark, data_dir)))
    flattened_df = flatten(tables, SCOPES, for_grouping=True)
    return curate(flattened_df, carried=[IS_PARSEABLE]).stage_counts(
        [scope.name for scope in SCOPES]
    )


def target_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the usable data per target, to help choose targets for single-target datasets."""
    return yields.target_yield(read_source_tables(spark, data_dir))


def _read_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "activities"), "activity_id")
