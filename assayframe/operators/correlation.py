"""Pearson correlations over pairwise-complete rows, and pruning of redundant columns."""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayframe.defaults import (
    CORRELATION_THRESHOLD,
    PROTECTED_DESCRIPTORS,
    PRUNING_CANDIDATES,
)
from assayframe.functions.columns import column, quoted, record
from assayframe.functions.numeric import finite_or_null, snap_to_zero
from assayframe.operators.encoding import get_indicator_groups, get_indicator_names
from assayframe.sources.scratch import create_literal_df


class Redundancy(NamedTuple):
    """The reason a column is pruned: the column it correlates with, and their Pearson r."""

    partner: str
    r: float


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], absolute: bool = False
) -> DataFrame:
    """Return one row per column pair, named in the given order, with `pair_count` and `r`.

    `r` is null if either column is constant over the rows where both are non-null. Value pairs
    are partially aggregated on the map side, so each task shuffles only one row per column pair.
    """
    value_pairs = (
        df.select(_to_double_array(columns).alias("cells"))
        .select("cells", F.posexplode("cells").alias("a", "x"))
        .select("a", "x", F.posexplode("cells").alias("b", "y"))
        .filter("a < b AND x IS NOT NULL AND y IS NOT NULL")
    )
    # Detect constant columns by min/max, since their merged partial variances are not exactly 0.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    correlations = value_pairs.groupBy("a", "b").agg(
        F.count("*").alias("pair_count"),
        F.when(both_vary, _clean_correlation(F.abs(r) if absolute else r)).alias("r"),
    )
    pairs = create_literal_df(
        df.sparkSession,
        [(*first, *second) for first, second in combinations(enumerate(columns), 2)],
        "a int, column_a string, b int, column_b string",
    )
    return (
        pairs.join(correlations, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["pair_count"])
    )


def encoded_correlation_matrix(
    encoded: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Correlate the numeric and indicator columns, ordering each pair's names by code point."""
    pairs = correlation_matrix(encoded, numeric_cols)
    if get_indicator_groups(encoded):
        pairs = pairs.unionByName(_indicator_correlations(encoded, numeric_cols))
    names = "column_a", "column_b"
    return pairs.withColumns(
        {"column_a": F.least(*names), "column_b": F.greatest(*names)}
    )


def _indicator_correlations(
    encoded: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Correlate each indicator with all preceding columns, without exploding rows into pairs.

    Uses the point-biserial formula, which derives the correlation from the difference between a
    column's overall mean and its mean over the rows where the indicator is 1.
    """
    names = F.lit([*numeric_cols, *get_indicator_names(encoded).values()])
    n = F.col("n")
    total = F.col("pair_count")
    mean_diff = F.col("shift")
    column_window = Window.partitionBy("a")
    has_variance = F.min("low").over(column_window) < F.max("high").over(column_window)
    grand_mean = F.try_divide(F.sum(n * F.col("mean")).over(column_window), total)
    sum_of_squares = F.sum(n * (F.col("variance") + mean_diff * mean_diff)).over(
        column_window
    )
    centred = (
        _moments_by_category(encoded, numeric_cols)
        .withColumn("pair_count", F.sum(n).over(column_window))
        .withColumn("shift", F.col("mean") - grand_mean)
        .withColumn("squares", F.when(has_variance, sum_of_squares))
    )
    active_count = F.sum(n).cast("double")
    denom_sq = F.try_divide(
        F.col("squares") * active_count * (total - active_count), total
    )
    return (
        centred.withColumn("b", F.explode("hot"))
        .filter("a < b")
        .groupBy("a", "b", "pair_count", "squares")
        .agg(
            _clean_correlation(
                F.try_divide(F.sum(n * mean_diff), F.sqrt(denom_sq))
            ).alias("r")
        )
        .select(F.get(names, "a"), F.get(names, "b"), "pair_count", "r")
        .toDF("column_a", "column_b", "pair_count", "r")
    )


def _moments_by_category(encoded: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Compute moments for each column index `a`, grouped by the active indicator indices `hot`."""
    active_indices, num_cols = [], len(numeric_cols)
    for group in get_indicator_groups(encoded).values():
        cases = [
            f"WHEN {quoted(name)} = 1 THEN {i}"
            for i, name in enumerate(group, num_cols)
        ]
        active_indices.append(F.expr(f"CASE {' '.join(cases)} END"))
        num_cols += len(group)

    def numeric_moments(x: Column) -> Column:
        return record(
            n=F.count(x),
            mean=F.avg(x),
            variance=F.var_pop(x),
            low=F.min(x),
            high=F.max(x),
        )

    def indicator_moments(index: Column) -> Column:
        x = F.when(F.array_contains("hot", index), 1.0).otherwise(0.0)
        return record(n=F.col("rows"), mean=x, variance=F.lit(0.0), low=x, high=x)

    categories = encoded.groupBy(*active_indices).agg(
        F.array(*active_indices).alias("hot"),
        F.count("*").alias("rows"),
        F.array(
            *[numeric_moments(column(name).cast("double")) for name in numeric_cols]
        ).alias("moments"),
    )
    indicators = F.transform(
        F.sequence(F.lit(len(numeric_cols)), F.lit(num_cols - 1)), indicator_moments
    )
    moments = F.posexplode(F.concat("moments", indicators)).alias("a", "moment")
    return categories.select("hot", moments).select("hot", "a", "moment.*")


def find_redundant_columns(
    df: DataFrame,
    candidates: Sequence[str] = PRUNING_CANDIDATES,
    protected: Sequence[str] = PROTECTED_DESCRIPTORS,
    threshold: float = CORRELATION_THRESHOLD,
) -> dict[str, Redundancy]:
    """Choose one column to drop from each pair whose absolute correlation exceeds `threshold`."""
    correlated = (
        correlation_matrix(df, candidates).filter(F.abs("r") > threshold).collect()
    )
    return choose_redundant_columns(
        {(p.column_a, p.column_b): p.r for p in correlated}, candidates, protected
    )


def choose_redundant_columns(
    correlations: Mapping[tuple[str, str], float],
    candidates: Sequence[str],
    protected: Sequence[str],
) -> dict[str, Redundancy]:
    """Choose the columns to drop from highly correlated pairs, in the order of `candidates`.

    An unprotected column paired with a protected one is always dropped. Otherwise the later
    column is dropped, unless the earlier one has already been dropped.
    """
    dropped: dict[str, Redundancy] = {}
    for pair in filter(correlations.__contains__, combinations(candidates, 2)):
        preferred, redundant = sorted(pair, key=lambda name: name not in protected)
        has_priority = preferred in protected and redundant not in protected
        if has_priority or preferred not in dropped:
            dropped.setdefault(redundant, Redundancy(preferred, correlations[pair]))
    return dropped


def _to_double_array(columns: Sequence[str]) -> Column:
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )


def _clean_correlation(r: Column) -> Column:
    """Snap rounding errors near 0 to 0, clamp to [-1, 1] and replace overflow NaNs with null."""
    return F.when(F.abs(r) <= 1, snap_to_zero(r)).otherwise(F.signum(finite_or_null(r)))
