"""Concentration unit conversion and potency label calculation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayframe.defaults import MOLAR_FACTORS, MOLAR_UPPER_BOUND, NANOMOLAR_LOWER_BOUND
from assayframe.functions.columns import lookup
from assayframe.functions.text import ascii_lower, strip


def normalize_unit(unit: Column) -> Column:
    """Lowercase the unit and trim whitespace, including tabs and non-breaking spaces."""
    return F.lower(strip(unit))


def infer_unit(value: Column, unit: Column) -> Column:
    """Normalize the reported unit, or infer a missing unit from the value where unambiguous."""
    return (
        F.when(unit.isNotNull(), ascii_lower(strip(unit)))
        .when(value > NANOMOLAR_LOWER_BOUND, "nm")
        .when(value <= MOLAR_UPPER_BOUND, "m")
    )


def molar_value(
    value: Column, unit: Column, factors: Mapping[str, float] = MOLAR_FACTORS
) -> Column:
    """Convert a value to mol/L, or return null if its unit is not a molar concentration."""
    # Fast path: nearly all units use the canonical spelling, such as "nM", and skip normalization.
    canonical_factors = {
        name[:-1] + name[-1].upper(): factor for name, factor in factors.items()
    }
    return value * F.coalesce(
        lookup(canonical_factors, unit), lookup(factors, infer_unit(value, unit))
    )


def molar_to_potency(molar: Column) -> Column:
    """Return -log10 of a molar concentration, or null if the concentration is not positive."""
    return 0.0 - F.log10(molar)


def impute_potency(reported_potency: Column, molar: Column) -> Column:
    """Return the reported potency, or derive it from the molar concentration if it is null."""
    return F.coalesce(reported_potency, molar_to_potency(molar))
