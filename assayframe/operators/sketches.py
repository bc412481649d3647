"""Approximate profiling with fixed-size sketches, in one scan and without shuffling raw values.

Per-task sketches are merged in two stages so that no single task has to read them all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from assayframe.functions.columns import column, record
from assayframe.operators.projection import (
    columns_of_type,
    melt,
    select_numeric,
    fill_missing_categories,
)
from assayframe.operators.statistics import QUARTILES

# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
_NUM_MERGE_GROUPS = 256


def approx_describe_numeric(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the exact count, mean and range of each numeric column, with approximate quartiles.

    Quartiles are not interpolated: each estimate is a value from the column.
    """
    columns = columns or select_numeric(df).columns

    def partial_summary(name: str) -> Column:
        value = column(name).cast("double")
        return record(
            column_name=F.lit(name),
            sketch=F.kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE),
            n=F.count(value),
            total=F.sum(value),
            low=F.min(value),
            high=F.max(value),
        )

    partials_df = (
        _by_merge_group(df)
        .agg(F.array(*map(partial_summary, columns)).alias("summaries"))
        .select(F.inline("summaries"))
        .filter(F.col("n") > 0)
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(QUARTILES.values()))
    )
    stats_df = partials_df.groupBy("column_name").agg(
        F.sum("n").alias("value_count"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.min("low").alias("minimum"),
        *[estimates[i].alias(name) for i, name in enumerate(QUARTILES)],
        F.max("high").alias("maximum"),
    )
    return fill_missing_categories(
        stats_df, "column_name", columns, zeros=["value_count"]
    )


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Estimate the distinct count of each string column, with a standard error below 1%."""
    columns = columns or columns_of_type(df, StringType)
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("value"), 15)
    counts_df = (
        _by_merge_group(melt(df, columns, "string"), "column_name")
        .agg(F.count("*").alias("values"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(
            F.sum("values").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    return fill_missing_categories(
        counts_df, "column_name", columns, zeros=counts_df.columns[1:]
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str] | None = None, support: float = 0.01
) -> DataFrame:
    """Estimate counts for the values with a relative frequency of at least `support` per column.

    The error is at most `support / 20` times the string column's value count, so no value that
    reaches `support` is missed and none below `0.9 * support` is reported.
    """
    columns = columns or columns_of_type(df, StringType)
    max_error = support / 20
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its input size.
    top_k = int(1 / (support - 2 * max_error)) + 1
    num_counters = int(3.5 / max_error)
    sketch = F.expr(f"approx_top_k_accumulate(value, {num_counters})")
    merge_sql = f"approx_top_k_combine(sketch, {num_counters})"
    return (
        _by_merge_group(melt(df, columns, "string"), "column_name")
        .agg(F.count("*").alias("values"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(
            F.sum("values").alias("value_count"),
            F.expr(f"approx_top_k_estimate({merge_sql}, {top_k})").alias("candidates"),
        )
        .select(
            "column_name",
            F.inline("candidates").alias("frequent_value", "count_estimate"),
            "value_count",
        )
        .filter(F.col("count_estimate") >= F.col("value_count") * (support - max_error))
    )


def _by_merge_group(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % _NUM_MERGE_GROUPS).groupBy(
        "_group", *keys
    )
