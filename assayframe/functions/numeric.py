"""Numeric helpers for handling NaN, infinity and floating-point rounding error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences this small come from summation order, not from the data.
TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def snap_to_zero(value: Column, below: float = TOLERANCE) -> Column:
    """Replace values whose magnitude is less than `below` with exactly 0."""
    return F.when(F.abs(value) < below, 0.0).otherwise(value)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)
