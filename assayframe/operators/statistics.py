"""Exact descriptive statistics.

Spark's `percentile` buffers all values of a group in one task's memory. This module computes
quartiles from distributed ranks instead, so they stay exact for groups of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from assayframe.defaults import LABEL
from assayframe.operators.ordering import running_total
from assayframe.operators.projection import (
    columns_of_type,
    melt,
    select_numeric,
    fill_missing_categories,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY = ("mean", "sd", "minimum", *QUARTILES, "maximum")


def describe_groups(df: DataFrame, by: str, value_col: str) -> DataFrame:
    """Return each group's `row_count`, `value_count` and `SUMMARY` statistics of non-null values.

    `sd` is the sample standard deviation, and quartiles use linear interpolation. Rows are
    pre-aggregated into value counts before sorting.
    """
    x = F.col("value")
    freq = F.col("rows")
    n = F.col("value_count")
    counts_df = df.groupBy(by, F.col(value_col).cast("double").alias("value")).agg(
        F.count("*").alias("rows")
    )
    weight = F.when(x.isNotNull(), freq).otherwise(0)
    totals = {"row_count": freq, "value_count": weight, "value_sum": x * freq}
    ranked_df = running_total(counts_df, by, ["value"], weight, totals)

    mean = F.try_divide("value_sum", n)
    sum_sq_dev = F.when(F.min(x) == F.max(x), 0.0).otherwise(
        F.sum(freq * (x - mean) * (x - mean))
    )
    return ranked_df.groupBy(by, "row_count", "value_count").agg(
        F.min(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_sq_dev, n - 1)).alias("sd"),
        F.min(x).alias("minimum"),
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max(x).alias("maximum"),
    )


def _quantile(probability: float) -> Column:
    position = (F.col("value_count") - 1) * probability
    next_rank = F.col("weight_before") + F.col("rows")
    lower = F.min(F.when(next_rank > F.floor(position), F.col("value")))
    upper = F.min(F.when(next_rank > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * (position - F.floor(position))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per numeric column, with its `value_count` and `SUMMARY` statistics."""
    columns = columns or select_numeric(df).columns
    stats_df = describe_groups(melt(df, columns, "double"), "column_name", "value")
    return fill_missing_categories(
        stats_df.drop("row_count"), "column_name", columns, zeros=["value_count"]
    )


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per string column, with its value count, distinct count and mode."""
    columns = columns or columns_of_type(df, StringType)
    counts_df = melt(df, columns, "string").groupBy("column_name", "value").count()
    stats_df = counts_df.groupBy("column_name").agg(
        F.sum("count").alias("value_count"),
        F.count("*").alias("distinct_count"),
        F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )
    count_cols = ["value_count", "distinct_count", "top_count"]
    return fill_missing_categories(stats_df, "column_name", columns, count_cols)


def describe_all(df: DataFrame) -> DataFrame:
    """Describe numeric and string columns in one report, with nulls for inapplicable statistics."""
    return describe_numeric(df).unionByName(describe_text(df), allowMissingColumns=True)


def label_summary(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return a single row with `label_min`, `label_mean` and `label_max`."""
    return df.agg(
        F.min(label_col).alias("label_min"),
        F.avg(label_col).alias("label_mean"),
        F.max(label_col).alias("label_max"),
    )
