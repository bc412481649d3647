"""Exact and sketch-based profiling queries for the measurements and the curated table."""

from pyspark.sql import DataFrame, SparkSession

from assayframe.defaults import LABEL, OUTLIER_DESCRIPTORS
from assayframe.operators import outliers, profile, sketches, statistics, yields
from assayframe.operators.partitioning import spread
from assayframe.queries import inputs
from assayframe.queries.inputs import ROW_ID
from assayframe.sources.scratch import materialize
from assayframe.sources.tables import read_table


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values checked by each cleaning rule, at the stage where the rule is applied."""
    return yields.category_counts(inputs.view(spark, data_dir))


def frequent_measure_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List measurement types with over 1,000 usable rows and whether curation accepts them."""
    return yields.frequent_measure_types(inputs.view(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for each numeric measurement column."""
    return statistics.describe_numeric(inputs.read_trusted_view(spark, data_dir))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and the mode for each string column of the measurements."""
    return statistics.describe_text(inputs.read_trusted_view(spark, data_dir))


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all numeric and string columns of the raw export in one report."""
    return statistics.describe_all(
        materialize(_read_dump_fields(spark, data_dir), "dump")
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw export's columns that contain nulls, by descending null count."""
    return profile.null_counts(_read_dump_fields(spark, data_dir), only_nonzero=True)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organism's share of the curated table, before rare organisms are grouped."""
    return profile.category_shares(inputs.curated(spark, data_dir), "organism")


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and the non-null and null counts of each measurement column."""
    return profile.completeness_report(inputs.read_trusted_view(spark, data_dir))


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many labels are imputed from molar values and how the distribution shifts."""
    return yields.imputation_audit(inputs.view(spark, data_dir))


def imputation_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label histograms before and after imputation."""
    return yields.imputation_histograms(inputs.view(spark, data_dir))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quartiles, IQR fences, whiskers and outlier counts for the curated label and descriptors."""
    curated_df = inputs.materialize_curated(
        spark, data_dir, LABEL, *OUTLIER_DESCRIPTORS
    )
    return outliers.iqr_outlier_report(curated_df)


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curated row with an outlier flag and the descriptors that triggered it."""
    curated_df = inputs.materialize_curated(
        spark, data_dir, *ROW_ID, *OUTLIER_DESCRIPTORS
    )
    return outliers.flag_outliers(curated_df).select(
        *ROW_ID, "is_outlier", "outlier_columns"
    )


def extreme_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three curated rows by molecular weight and the top three by potency."""
    return outliers.extreme_molecules(inputs.curated(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with approximate quartiles for each numeric measurement column."""
    return sketches.approx_describe_numeric(inputs.read_trusted_view(spark, data_dir))


def approx_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in the full molecule catalogue, using IQR fences from approximate quartiles."""
    properties_df = spread(
        read_table(spark, data_dir, "compound_properties"), "molregno"
    )
    report_df = outliers.iqr_outlier_report(
        properties_df, OUTLIER_DESCRIPTORS, describe=sketches.approx_describe_numeric
    )
    return report_df.drop("median", "lower_whisker", "upper_whisker", "outlier_percent")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count for each string column of the measurements."""
    return sketches.approx_distinct_counts(inputs.read_trusted_view(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in a string column, such as control molecules."""
    return sketches.approx_frequent_values(inputs.read_trusted_view(spark, data_dir))


def _read_dump_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.dump(spark, data_dir).drop("record_id")
