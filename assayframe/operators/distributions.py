"""Histograms and density curves, returned as DataFrames ready for plotting.

Both scan their input twice, first for each group's range and then for its counts. Group keys must
not be null, and non-finite values are ignored.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.functions.numeric import TOLERANCE, finite_or_null
from assayframe.operators.partitioning import lookup_join
from assayframe.sources.scratch import materialize

# Values are binned at 1/200 of the bandwidth, and the kernel is truncated at 10 bandwidths. The
# combined approximation error is at most 0.05% of the peak density.
_CELLS_PER_BANDWIDTH = 200
_KERNEL_CUTOFF = 10


def histogram(df: DataFrame, value_col: str, bins: int, by: str) -> DataFrame:
    """Count each group's values in equal-width bins from min to max, including empty bins.

    The last bin includes its upper edge. If all values are equal, the range is padded by 0.5 on
    each side. Every row also includes its group's `mean`.
    """
    values = _select_finite_values(df, value_col, by)
    min_value = F.min("value")
    max_value = F.max("value")
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    group_stats = values.groupBy(by).agg(
        (min_value - padding).alias("start"),
        ((max_value - min_value + 2 * padding) / bins).alias("width"),
        F.avg("value").alias("mean"),
    )
    ranges = materialize(group_stats, "ranges")

    start = F.col("start")
    width = F.col("width")
    bin_number = F.col("bin_number")
    bin_index = F.floor(F.try_divide(F.col("value") - start, width) + TOLERANCE)
    counts = (
        lookup_join(values, ranges, by, spread_by=["value"])
        .groupBy(
            by, F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin_number")
        )
        .count()
    )
    return (
        ranges.withColumn(
            "bin_number", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
        )
        .join(counts, [by, "bin_number"], "left")
        .select(
            by,
            bin_number,
            (start + bin_number * width).alias("bin_start"),
            (start + (bin_number + 1) * width).alias("bin_end"),
            F.zeroifnull("count").alias("row_count"),
            "mean",
        )
    )


def density_curve(
    df: DataFrame, value_col: str, by: str, num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, on a uniform grid from min to max.

    The bandwidth follows Scott's rule. Values are binned before the shuffle, so the cost per row
    does not depend on `num_points`. Groups whose values are all equal are omitted.
    """
    values = _select_finite_values(df, value_col, by)
    group_stats = values.groupBy(by).agg(
        F.count("*").alias("n"),
        F.min("value").alias("start"),
        ((F.max("value") - F.min("value")) / (num_points - 1)).alias("step"),
        (F.stddev_samp("value") * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
    )
    kde_params = materialize(group_stats.filter(F.col("step") > 0), "curves")

    start, step, bandwidth, centre = map(
        F.col, ["start", "step", "bandwidth", "centre"]
    )
    bin_index = F.floor(
        F.try_divide(F.col("value") - start, bandwidth) * _CELLS_PER_BANDWIDTH
    )
    binned = (
        lookup_join(values, kde_params, by, spread_by=["value"])
        .groupBy(*kde_params.columns, bin_index)
        .agg(F.avg("value").alias("centre"), F.count("*").alias("weight"))
    )

    radius = _KERNEL_CUTOFF * bandwidth
    first_point = F.greatest(F.floor((centre - radius - start) / step), F.lit(0)).cast(
        "int"
    )
    last_point = F.least(
        F.ceil((centre + radius - start) / step), F.lit(num_points - 1)
    ).cast("int")
    x = start + F.col("point_number") * step
    kernel = F.exp(-0.5 * F.pow(F.try_divide(x - centre, bandwidth), 2)) / math.sqrt(
        2 * math.pi
    )
    densities = (
        binned.withColumn(
            "point_number", F.explode(F.sequence(first_point, last_point))
        )
        .groupBy(by, "point_number")
        .agg(
            F.sum(F.try_divide(F.col("weight") * kernel, F.col("n") * bandwidth)).alias(
                "density"
            )
        )
    )
    return (
        kde_params.withColumn(
            "point_number", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .join(densities, [by, "point_number"], "left")
        .select(by, "point_number", x.alias("x"), bandwidth, "density")
        .fillna(0.0, "density")
    )


def _select_finite_values(df: DataFrame, value_col: str, by: str) -> DataFrame:
    values = df.select(
        by, finite_or_null(F.col(value_col).cast("double")).alias("value")
    )
    return values.filter(F.isnotnull("value"))
