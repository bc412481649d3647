"""Cleaning: unit conversion, potency labels and data quality filters.

Every filter is stateless, so the same code works on batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import (
    ASSAY_TYPES,
    BLOCKED_COMMENTS,
    LABEL,
    MEASURE_TYPES,
    MOLAR_FACTORS,
    REQUIRED_DESCRIPTORS,
)
from assayframe.functions import quality
from assayframe.functions.numeric import finite_or_null, snap_to_zero
from assayframe.functions.units import (
    impute_potency,
    molar_value,
    normalize_unit,
    molar_to_potency,
)


def require_numeric(df: DataFrame, name: str) -> DataFrame:
    """Cast the column to double and drop rows where it is not a finite number."""
    return df.withColumn(name, finite_or_null(F.col(name).try_cast("double"))).filter(
        F.isnotnull(name)
    )


def filter_validity(
    df: DataFrame, blocked: Sequence[str] = BLOCKED_COMMENTS
) -> DataFrame:
    """Drop measurements that a curator has flagged as invalid."""
    return df.filter(quality.is_trusted(blocked))


def drop_missing(
    df: DataFrame, columns: Sequence[str] = REQUIRED_DESCRIPTORS
) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(quality.all_not_null(*columns))


def filter_measure_types(
    df: DataFrame, types: Sequence[str] = MEASURE_TYPES
) -> DataFrame:
    """Keep the given measure types (by default, concentrations)."""
    return df.filter(quality.is_measure_type(types))


def filter_assay_types(df: DataFrame, types: Sequence[str] = ASSAY_TYPES) -> DataFrame:
    """Keep the given assay types (by default, those measuring a direct effect on the target)."""
    return df.filter(quality.is_assay_type(types))


def filter_exact_relation(df: DataFrame) -> DataFrame:
    """Drop censored values, which give only an upper or lower bound on the concentration."""
    return df.filter(quality.is_exact())


def drop_flagged_duplicates(df: DataFrame) -> DataFrame:
    """Keep measurements marked as non-duplicates and drop the `potential_duplicate` column."""
    return df.filter(quality.is_original()).drop("potential_duplicate")


def to_molar(df: DataFrame, factors: Mapping[str, float] = MOLAR_FACTORS) -> DataFrame:
    """Add `value_molar`, which is null where the value or its unit cannot be converted."""
    molar = molar_value(F.col("standard_value"), F.col("standard_units"), factors)
    return df.withColumn("value_molar", molar)


def with_labels(df: DataFrame) -> DataFrame:
    """Add `value_molar` and `label`, the two derived columns checked by the quality rules."""
    label = impute_potency(F.col("potency_value"), F.col("value_molar"))
    return to_molar(df).withColumn(LABEL, label)


def clean_measurements(
    view: DataFrame, descriptors: Sequence[str] = REQUIRED_DESCRIPTORS
) -> DataFrame:
    """Return the rows that pass every quality rule, with their molar value and label."""
    return (
        view.transform(filter_validity)
        .transform(drop_missing, descriptors)
        .transform(filter_measure_types)
        .transform(filter_assay_types)
        .transform(filter_exact_relation)
        .transform(require_numeric, "standard_value")
        .transform(drop_flagged_duplicates)
        .transform(with_labels)
        .transform(drop_missing, ["value_molar", LABEL])
    )


def rejected_measurements(view: DataFrame) -> DataFrame:
    """Return one row per rejected measurement, listing every quality rule it fails."""
    return (
        with_labels(view)
        .groupBy(
            "activity_id",
            F.concat_ws(",", *quality.failed_rules()).alias("failed_rules"),
        )
        .agg(F.count("*").alias("view_rows"))
        .filter(F.col("failed_rules") != "")
        .withColumn("first_rule", F.substring_index("failed_rules", ",", 1))
        .select("activity_id", "first_rule", "failed_rules", "view_rows")
    )


def convert_units(activities: DataFrame) -> DataFrame:
    """Add `units_norm`, `value_molar`, `unit_inferred` and `label` without dropping rows.

    A reported potency is only used if the underlying value can be converted to molar.
    """
    is_converted = F.isnotnull("value_molar")
    return with_labels(activities).withColumns(
        {
            "units_norm": normalize_unit(F.col("standard_units")),
            "unit_inferred": is_converted & F.isnull("standard_units"),
            LABEL: F.when(is_converted, F.col(LABEL)),
        }
    )


def summarize_unit_usage(activities: DataFrame) -> DataFrame:
    """Summarize conversion counts and label agreement by measure type and normalized unit."""
    is_reported = F.isnotnull("potency_value")
    abs_diff = F.abs(F.col("potency_value") - molar_to_potency(F.col("value_molar")))
    return (
        convert_units(activities)
        .groupBy("standard_type", "units_norm")
        .agg(
            F.count("*").alias("activity_count"),
            F.count("value_molar").alias("converted_count"),
            F.count_if(is_reported & F.isnull("value_molar")).alias("lost_labels"),
            F.count_if(~is_reported & F.isnotnull(LABEL)).alias("recovered_labels"),
            snap_to_zero(F.avg(abs_diff), below=1e-6).alias("mean_gap"),
        )
    )
