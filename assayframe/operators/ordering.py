"""Ranks, running totals and limits that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayframe.sources.scratch import materialize

Ordering = Sequence[Column | str]


def top_k_rows(
    df: DataFrame,
    order_by: Ordering,
    k: int = 3,
    by: Sequence[str] = (),
    place: str = "place",
) -> DataFrame:
    """Return the top `k` rows overall or per group, with a 1-based rank in the `place` column.

    Spark keeps only `k` rows per task and group before the shuffle, so large groups are safe.
    """
    candidates_df = df if by else df.orderBy(*order_by).limit(k)
    window = Window.partitionBy(*(by or [F.lit(0)])).orderBy(*order_by)
    return candidates_df.withColumn(place, F.row_number().over(window)).filter(
        F.col(place) <= k
    )


def running_total(
    df: DataFrame,
    by: str,
    order_by: Ordering,
    weight: Column,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add `weight_before`, the sum of `weight` over the preceding rows of the same group.

    Rows are sorted and split into slices, so a large group spans many slices. A window sum is
    computed per slice and offset by the sum of the preceding slices. `totals` maps extra column
    names to expressions whose group total is added to every row. `by` must not be null.
    """
    totals = totals or {}
    sorted_df = df.repartitionByRange(by, *order_by).sortWithinPartitions(by, *order_by)
    # Range boundaries are sampled, so materialize to give both consumers below the same slices.
    sliced_df = materialize(sorted_df.withColumn("_slice", _slice_id()), "slices")

    group_window = Window.partitionBy(by)
    offsets_df = (
        sliced_df.groupBy(by, "_slice")
        .agg(
            F.sum(weight).alias("_weight"),
            *[F.sum(c).alias(name) for name, c in totals.items()],
        )
        .select(
            by,
            "_slice",
            _exclusive_prefix_sum(
                F.col("_weight"), group_window.orderBy("_slice")
            ).alias("_offset"),
            *[F.sum(name).over(group_window).alias(name) for name in totals],
        )
    )
    slice_prefix_sum = _exclusive_prefix_sum(
        weight, Window.partitionBy(by, "_slice").orderBy(*order_by)
    )
    return (
        sliced_df.join(offsets_df.hint("shuffle_hash"), [by, "_slice"])
        .withColumn("weight_before", F.col("_offset") + slice_prefix_sum)
        .drop("_slice", "_offset")
    )


def add_row_number(
    df: DataFrame, by: str, order_by: Ordering, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group. The ordering must have no ties within a group."""
    cumulative_df = running_total(df, by, order_by, F.lit(1))
    return cumulative_df.select(
        *df.columns, (F.col("weight_before") + 1).cast("int").alias(output_col)
    )


def limit_rows(df: DataFrame, n: int, key: str, then_by: Ordering = ()) -> DataFrame:
    """Return the first `n` rows ordered by a non-null `key` ascending, then by `then_by`.

    `orderBy().limit(n)` would send `n` full rows from every task to a single task. Instead, this
    materializes the rows once, ranks only their keys, and filters on the cutoff key.
    """
    if n <= 0:
        return df.limit(0)
    df = materialize(df, "uncapped")
    if df.count() <= n:
        return df
    key_counts = df.groupBy(key).agg(F.count("*").alias("rows"))
    cumulative_df = running_total(
        key_counts.withColumn("table", F.lit(0)), "table", [key], F.col("rows")
    )
    rows_before = F.col("weight_before")
    cutoff = cumulative_df.filter(
        (rows_before < n) & (rows_before + F.col("rows") >= n)
    ).first()
    boundary_df = (
        df.filter(F.col(key) == cutoff[key])
        .orderBy(key, *then_by)
        .limit(n - cutoff.weight_before)
    )
    return df.filter(F.col(key) < cutoff[key]).unionByName(boundary_df)


def _slice_id() -> Column:
    """Return a non-decreasing ID that splits each sorted partition into several slices.

    Partition IDs alone would be too few to hash evenly. The square root yields about 12 slices
    for a partition of 10,000 rows and about 400 for one of 10 million rows.
    """
    row_in_partition = F.monotonically_increasing_id() % 2**33
    slice_in_partition = F.floor(F.sqrt(row_in_partition) / 8)
    return F.shiftleft(F.spark_partition_id().cast("bigint"), 16) + slice_in_partition


def _exclusive_prefix_sum(value: Column, window: Window) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
