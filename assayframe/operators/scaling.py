"""Standardisation and missing-value imputation for numeric columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import SCALED_DESCRIPTORS
from assayframe.functions.columns import column
from assayframe.functions.numeric import finite_or_null, snap_to_zero


class ScalingParams(NamedTuple):
    """A column's fitted mean and standard deviation. `deviation` is None for a constant column."""

    mean: float | None
    deviation: float | None


def fit_scaling_params(
    df: DataFrame, columns: Sequence[str] = SCALED_DESCRIPTORS, population: bool = False
) -> dict[str, ScalingParams]:
    """Fit each column's mean and sample or population standard deviation in one aggregation."""
    stddev_fn = F.stddev_pop if population else F.stddev_samp
    moments = [
        F.struct(F.avg(value), F.when(F.min(value) < F.max(value), stddev_fn(value)))
        for value in map(column, columns)
    ]
    return {
        name: ScalingParams(*stats)
        for name, stats in zip(columns, df.agg(*moments).first())
    }


def apply_scaling(
    df: DataFrame, params: Mapping[str, ScalingParams], keep_nulls: bool = False
) -> DataFrame:
    """Replace each column with its z-score.

    A column that was constant when fitted becomes 0, as do its nulls unless `keep_nulls` is set.
    """
    scaled_cols = {}
    for name, (mean, stddev) in params.items():
        if stddev:
            scaled_cols[name] = snap_to_zero((column(name) - mean) / stddev)
        else:
            scaled_cols[name] = (
                F.when(column(name).isNotNull(), 0.0) if keep_nulls else F.lit(0.0)
            )
    return df.withColumns(scaled_cols)


def standardize(
    df: DataFrame, columns: Sequence[str] = SCALED_DESCRIPTORS, population: bool = False
) -> DataFrame:
    """Scale the columns to zero mean and unit sample or population standard deviation."""
    return apply_scaling(
        df, fit_scaling_params(df, columns, population), keep_nulls=population
    )


def impute_numeric(
    df: DataFrame, zero_columns: Sequence[str], mean_columns: Sequence[str] = ()
) -> DataFrame:
    """Cast the columns to double and impute missing or invalid values with 0 or the column mean."""
    columns = [*zero_columns, *mean_columns]
    numeric_df = df.withColumns(
        {name: finite_or_null(column(name).try_cast("double")) for name in columns}
    )
    fill_values = dict.fromkeys(zero_columns, 0.0)
    if mean_columns:
        means = numeric_df.agg(*[F.avg(column(name)) for name in mean_columns]).first()
        fill_values.update(zip(mean_columns, means))
    return numeric_df.withColumns(
        {c: F.coalesce(column(c), F.lit(value)) for c, value in fill_values.items()}
    )
