"""Data quality rules that a measurement must pass to be used for training.

Each predicate is a simple comparison that supports predicate pushdown. A predicate that evaluates
to null counts as a failure, as it does in a filter.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayframe.defaults import (
    ASSAY_TYPES,
    BLOCKED_COMMENTS,
    LABEL,
    MEASURE_TYPES,
    REQUIRED_DESCRIPTORS,
)


def all_of(predicates: Iterable[Column]) -> Column:
    """Combine predicates with AND, returning true if there are none."""
    return reduce(and_, predicates, F.lit(True))


def is_trusted(blocked: Sequence[str] = BLOCKED_COMMENTS) -> Column:
    """Check that the data validity comment is null (the usual case) or not in `blocked`."""
    validity_comment = F.col("data_validity_comment")
    return validity_comment.isNull() | ~validity_comment.isin(*blocked)


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return all_of(F.isnotnull(name) for name in columns)


def is_measure_type(types: Sequence[str] = MEASURE_TYPES) -> Column:
    """Check that the measure type exactly matches one of `types`."""
    return F.col("standard_type").isin(*types)


def is_assay_type(types: Sequence[str] = ASSAY_TYPES) -> Column:
    """Check that the assay type exactly matches one of `types`."""
    return F.col("assay_type").isin(*types)


def is_exact() -> Column:
    """Check that the value is an exact measurement, not a censored one such as "> 10000"."""
    return F.col("standard_relation") == "="


def is_original() -> Column:
    """Check that the duplicate flag, which may be an integer or a boolean, is 0 or false."""
    return F.col("potential_duplicate").cast("int") == 0


_RULES = {
    "validity": is_trusted,
    "descriptors": lambda: all_not_null(*REQUIRED_DESCRIPTORS),
    "type": is_measure_type,
    "assay": is_assay_type,
    "relation": is_exact,
    "value": lambda: all_not_null("standard_value"),
    "unit": lambda: all_not_null("value_molar"),
    "duplicate": is_original,
    "label": lambda: all_not_null(LABEL),
}
RULES = tuple(_RULES)
ACCEPTED = "accepted"

# Rules that need joined molecule or assay columns, and rules that need only measurement columns.
JOINED_RULES = ("descriptors", "assay")
OWN_RULES = tuple(rule for rule in RULES if rule not in JOINED_RULES)


def passes_rules(*rules: str) -> Column:
    """Check that a row passes all the named rules."""
    return all_of(_RULES[rule]() for rule in rules)


def rules_before(rule: str) -> tuple[str, ...]:
    """Return the names of the rules applied before `rule`."""
    return RULES[: RULES.index(rule)]


def failed_rules() -> list[Column]:
    """Return one column per rule, in order: the rule name if the row fails it, otherwise null."""
    return [
        F.when(predicate(), None).otherwise(rule) for rule, predicate in _RULES.items()
    ]


def first_failed_rule_index(rules: Sequence[str]) -> Column:
    """Return the lowest `RULES` index among the failed `rules`, or `len(RULES)` if all pass."""
    failed_indices = [
        F.when(passes_rules(rule), None).otherwise(RULES.index(rule)) for rule in rules
    ]
    return F.least(*failed_indices, F.lit(len(RULES)))


def outcome() -> Column:
    """Return the name of the first rule that the row fails, or `accepted` if all pass."""
    return F.coalesce(*failed_rules(), F.lit(ACCEPTED))
