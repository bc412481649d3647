"""Scopes: the target and organism filters that datasets are built for."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import EGFR_SYNONYMS, HUMAN
from assayframe.functions.text import ascii_lower
from assayframe.session import run_concurrently

T = TypeVar("T")

TARGETS = ("EGFR", "ALL")
ORGANISM_SCOPES = ("HUMAN", "ALL")


def filter_organism(targets: DataFrame, organism: str = HUMAN) -> DataFrame:
    """Keep the targets whose `organism` exactly matches the given value."""
    return targets.filter(F.col("organism") == organism)


def filter_target(
    targets: DataFrame, synonyms: Sequence[str] = EGFR_SYNONYMS
) -> DataFrame:
    """Keep the targets whose name contains one of the synonyms, ignoring ASCII case."""
    name = ascii_lower(F.col("pref_name"))
    matches = [name.contains(ascii_lower(F.lit(synonym))) for synonym in synonyms]
    return targets.filter(reduce(or_, matches))


@dataclass(frozen=True)
class Scope:
    """A filter on target name and organism. If both are restricted, a target must match both."""

    target: str = "ALL"
    organism_scope: str = "ALL"

    def __post_init__(self) -> None:
        if self.target not in TARGETS:
            raise ValueError(f"target must be one of {TARGETS}, not {self.target!r}")
        if self.organism_scope not in ORGANISM_SCOPES:
            raise ValueError(
                f"organism scope must be one of {ORGANISM_SCOPES}, not {self.organism_scope!r}"
            )

    @property
    def name(self) -> str:
        """The scope name: `all`, `human`, `all_egfr` or `human_egfr`."""
        suffix = "" if self.target == "ALL" else f"_{self.target}"
        return f"{self.organism_scope}{suffix}".lower()

    def select(self, targets: DataFrame) -> DataFrame:
        """Filter the target dictionary to this scope."""
        if self.organism_scope == "HUMAN":
            targets = filter_organism(targets)
        return filter_target(targets) if self.target == "EGFR" else targets


SCOPES = tuple(
    Scope(target, organisms) for target in TARGETS for organisms in ORGANISM_SCOPES
)
UNFILTERED_SCOPE = Scope()


def tag_scopes(targets: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Return one row per target and matching scope, with the scope name in `scope`."""
    tagged = [
        scope.select(targets).withColumn("scope", F.lit(scope.name)) for scope in scopes
    ]
    return reduce(DataFrame.unionByName, tagged)


def for_each_scope(
    df: DataFrame, action: Callable[[DataFrame], T], scopes: Sequence[Scope] = SCOPES
) -> dict[str, T]:
    """Run `action` concurrently on each scope of a materialized table; key results by scope name."""
    scope_dfs = {
        scope.name: df.filter(F.col("scope") == scope.name) for scope in scopes
    }
    actions = {name: partial(action, scope_df) for name, scope_df in scope_dfs.items()}
    return run_concurrently(df.sparkSession, actions)
