"""Interquartile range (IQR) outlier detection. Outliers are reported and flagged, never removed.

The most potent and the heaviest compounds are often the most informative for a model.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import IQR_MULTIPLIER, LABEL, OUTLIER_DESCRIPTORS, SMILES
from assayframe.functions.columns import column
from assayframe.functions.numeric import TOLERANCE, percent
from assayframe.operators.ordering import top_k_rows
from assayframe.operators.projection import melt, fill_missing_categories
from assayframe.operators.statistics import QUARTILES, describe_numeric

DescribeFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def compute_iqr_bounds(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    describe: DescribeFn = describe_numeric,
) -> DataFrame:
    """Return one row per column with its quartiles and fences `multiplier` IQRs beyond them."""
    margin = multiplier * (F.col("q3") - F.col("q1"))
    return describe(df, columns).select(
        "column_name",
        "value_count",
        *QUARTILES,
        (F.col("q1") - margin).alias("lower_fence"),
        (F.col("q3") + margin).alias("upper_fence"),
    )


def iqr_outlier_report(
    df: DataFrame,
    columns: Sequence[str] = (LABEL, *OUTLIER_DESCRIPTORS),
    multiplier: float = IQR_MULTIPLIER,
    describe: DescribeFn = describe_numeric,
) -> DataFrame:
    """Report each column's quartiles, fences, box-plot whiskers, and outlier count and percentage.

    `describe` supplies exact or approximate quartiles. Only one row per column is broadcast.
    """
    bounds_df = compute_iqr_bounds(df, columns, multiplier, describe)
    is_outlier = _is_outside(F.col("value"), F.col("lower_fence"), F.col("upper_fence"))
    inlier = F.when(~is_outlier, F.col("value"))
    report_df = (
        melt(df, columns, "double")
        .join(F.broadcast(bounds_df), "column_name")
        .groupBy(*bounds_df.columns)
        .agg(
            F.min(inlier).alias("lower_whisker"),
            F.max(inlier).alias("upper_whisker"),
            F.count_if(is_outlier).alias("outlier_count"),
            percent(F.count_if(is_outlier), F.count("*")).alias("outlier_percent"),
        )
    )
    return fill_missing_categories(
        report_df, "column_name", columns, zeros=["value_count", "outlier_count"]
    )


def flag_outliers(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_DESCRIPTORS,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add `outlier_columns`, the comma-separated columns outside their fences, and `is_outlier`."""
    bounds = {
        row.column_name: row
        for row in compute_iqr_bounds(df, columns, multiplier).collect()
    }
    outlier_names = [
        F.when(
            _is_outside(
                column(name), bounds[name].lower_fence, bounds[name].upper_fence
            ),
            name,
        )
        for name in columns
        if bounds[name].value_count > 0
    ]
    flagged_df = df.withColumn("outlier_columns", F.concat_ws(",", *outlier_names))
    return flagged_df.withColumn("is_outlier", F.col("outlier_columns") != "")


def extreme_molecules(curated_df: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` rows by molecular weight and by potency, for manual review."""
    selected_df = curated_df.select(
        "activity_id", "organism", SMILES, "mw_freebase", LABEL
    )
    scores = F.create_map(
        F.lit("heaviest"), "mw_freebase", F.lit("most_potent"), F.round(LABEL, 9)
    )
    scored_df = selected_df.select(F.explode(scores).alias("ranking", "score"), "*")
    top_df = top_k_rows(
        scored_df, [F.desc_nulls_last("score"), *selected_df.columns], k, by=["ranking"]
    )
    return top_df.select("ranking", "place", *selected_df.columns)


def _is_outside(value: Column, lower: Column | float, upper: Column | float) -> Column:
    return (value < lower - TOLERANCE) | (value > upper + TOLERANCE)
