"""Denormalize the source tables into one row per measurement and target component.

Measurements are shuffled at most twice, by assay and by molecule, and a single scan of those two
columns detects hot keys for both joins. Broadcastable targets are joined last, so that neither
their names nor the fan-out from components and scopes is shuffled. Larger target tables are joined
to the assays first.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayframe.defaults import COLOCATION_KEY, UNKNOWN
from assayframe.functions.quality import passes_rules
from assayframe.operators.partitioning import (
    SALT,
    HotKeyDetector,
    replicate_by_salt,
    can_broadcast,
    with_shuffle_hash_hint,
    repartition_for_join,
    join_with_salts,
    lookup_join,
    estimate_num_partitions,
)
from assayframe.operators.projection import fill_missing_categories
from assayframe.operators.scopes import UNFILTERED_SCOPE, Scope, tag_scopes
from assayframe.session import run_concurrently
from assayframe.sources.schemas import STRICT_DUMP_COLUMNS, VIEW_COLUMNS
from assayframe.sources.scratch import materialize
from assayframe.sources.tables import SourceTables

JOIN_OUTCOMES = (
    "no_assay",
    "no_target",
    "no_molecule",
    "no_structure",
    "no_component",
    "one_component",
    "several_components",
)

# The assay join only sorts its rows, so each task can handle several input splits.
_SPLITS_PER_ASSAY_TASK = 3


def join_assays(
    activities: DataFrame, assays: DataFrame, hot_keys: HotKeyDetector | None = None
) -> DataFrame:
    """Join measurements to their assays, dropping unmatched measurements.

    The partition count scales with the input size so that sorts do not spill to disk.
    """
    num_partitions = (
        estimate_num_partitions(activities, assays) // _SPLITS_PER_ASSAY_TASK
    )
    return lookup_join(
        activities, assays, "assay_id", hot_keys=hot_keys, tasks=num_partitions
    )


def join_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Join assays or measurements to their targets, dropping unmatched rows."""
    return lookup_join(df, targets, "tid", spread_by=["assay_id"])


def join_components(
    targets: DataFrame, bridge: DataFrame, sequences: DataFrame, how: str = "left"
) -> DataFrame:
    """Return one row per target and component, with the component's `organism`."""
    components = lookup_join(bridge, sequences, "component_id", how, spread_by=["tid"])
    return lookup_join(targets, components, "tid", how, spread_by=["tid"])


def mark_repeated_components(tables: SourceTables) -> SourceTables:
    """Set `is_repeat` on all but the first component for each target and organism.

    These components duplicate a measurement within its replicate group. Flagging them here avoids
    shuffling the measurements to deduplicate them.
    """
    sequences = tables.component_sequences
    components = lookup_join(
        tables.target_components, sequences, "component_id", "left", ["tid"]
    )
    window = Window.partitionBy("tid", F.coalesce("organism", F.lit(UNKNOWN)))
    is_repeat = F.col("component_id") > F.min("component_id").over(window)
    flagged = components.select("tid", "component_id", is_repeat.alias("is_repeat"))
    return replace(tables, target_components=flagged)


def join_molecules(
    df: DataFrame,
    molecules: DataFrame,
    hot_keys: HotKeyDetector,
    num_partitions: int = 0,
) -> DataFrame:
    """Join measurements to their molecules and structures, dropping unmatched measurements.

    The same stage then fans out and aggregates these narrow rows, so the partition count scales
    with the input size. If partitions were coalesced by shuffle size, tasks would hold many times
    the data they read. Rows that will be aggregated are left unsorted; other output is sorted by
    molecule, which compresses well.
    """
    if can_broadcast(molecules):
        return lookup_join(df, molecules, "molregno")
    salts = hot_keys.salts("molregno")
    num_partitions = num_partitions or estimate_num_partitions(df, molecules)
    if COLOCATION_KEY in molecules.columns:
        return join_with_salts(
            df,
            with_shuffle_hash_hint(molecules, num_partitions),
            "molregno",
            salts,
            tasks=num_partitions,
        )
    return join_with_salts(df, molecules, "molregno", salts, tasks=num_partitions).drop(
        SALT
    )


def join_properties(structures: DataFrame, properties: DataFrame) -> DataFrame:
    """Left join descriptors onto a table with one row per molecule; missing ones are null."""
    return structures.join(properties, _get_molecule_join_keys(properties), "left")


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables joined to measurements. `targets` is None once joined into `assays`.

    `molecule_tasks` holds the partition count once `molecules` is partitioned for its join.
    """

    assays: DataFrame
    molecules: DataFrame
    targets: DataFrame | None
    hot_keys: HotKeyDetector
    molecule_tasks: int = 0

    @classmethod
    def of(
        cls,
        tables: SourceTables,
        scopes: Sequence[Scope] = (UNFILTERED_SCOPE,),
        components: str | None = "left",
    ) -> "Dimensions":
        """Pre-join the seven dimension tables.

        `components` is the join type for the component tables, or None to skip them.
        """
        renames = {"pref_name": "target_name", "organism": "target_organism"}
        scoped_targets = tag_scopes(
            tables.target_dictionary, scopes
        ).withColumnsRenamed(renames)
        assays, targets = tables.assays, scoped_targets
        if components:
            component_tables = tables.target_components, tables.component_sequences
            targets = join_components(scoped_targets, *component_tables, components)
        if not can_broadcast(targets):
            assays = join_targets(assays, targets)
            targets = None
        elif UNFILTERED_SCOPE not in scopes:
            assays = assays.join(F.broadcast(scoped_targets), "tid", "left_semi")
        return cls(
            assays,
            _prepare_molecules(tables),
            targets,
            _find_hot_keys(tables.activities),
        )

    def stored(self) -> "Dimensions":
        """Return a materialized copy, so the dimension joins are not recomputed for each batch."""
        tables = {
            name: df for name, df in vars(self).items() if isinstance(df, DataFrame)
        }
        write_jobs = {
            name: partial(materialize, df, name) for name, df in tables.items()
        }
        return replace(self, **run_concurrently(self.assays.sparkSession, write_jobs))

    def for_grouping(self, structures: DataFrame) -> "Dimensions":
        """Add the `COLOCATION_KEY` flag, which lets `replicate_stats` skip a shuffle for most rows.

        The join colocates a molecule's replicates in one partition, unless the molecule is a hot
        key or shares its InChIKey hash with another row of `structures`. `structures` must cover
        all of `molecules`. No flag is added if `molecules` can be broadcast.
        """
        if can_broadcast(self.molecules):
            return self
        digest = F.xxhash64(F.coalesce("standard_inchi_key", F.lit(UNKNOWN))).alias(
            "digest"
        )
        digests = structures.select("molregno", digest)
        duplicate_digests = materialize(
            digests.groupBy("digest").count().filter("count > 1"), "shared-hashes"
        )
        non_colocated = lookup_join(
            digests, duplicate_digests, "digest", "left_semi", ["molregno"]
        ).select("molregno")
        if (salts := self.hot_keys.salts("molregno")) is not None:
            non_colocated = non_colocated.union(
                structures.filter(salts > 1).select("molregno")
            )
        non_colocated = materialize(
            non_colocated.distinct().withColumn(COLOCATION_KEY, F.lit(False)),
            "molecules-apart",
        )
        if SALT in self.molecules.columns:
            non_colocated = replicate_by_salt(non_colocated, salts)
        non_colocated = with_shuffle_hash_hint(non_colocated, self.molecule_tasks)
        flagged = self.molecules.join(
            non_colocated, _get_molecule_join_keys(non_colocated), "left"
        )
        return replace(
            self, molecules=flagged.withColumn(COLOCATION_KEY, F.isnull(COLOCATION_KEY))
        )

    def join(self, activities: DataFrame) -> DataFrame:
        """Join measurements to the dimensions.

        `activities` may be a stream, in which case hot keys are estimated from the batch table.
        """
        with_assays = join_assays(activities, self.assays, self.hot_keys)
        joined = join_molecules(
            with_assays, self.molecules, self.hot_keys, self.molecule_tasks
        )
        return (
            joined
            if self.targets is None
            else joined.join(F.broadcast(self.targets), "tid")
        )


def flatten(
    tables: SourceTables,
    scopes: Sequence[Scope] = (UNFILTERED_SCOPE,),
    components: str | None = "left",
    for_grouping: bool = False,
) -> DataFrame:
    """Return one row per measurement, `scope` and target component, with all source columns.

    Set `for_grouping` to reduce shuffling when wide rows will be aggregated into replicate groups;
    see `Dimensions.for_grouping`.
    """
    dimensions = Dimensions.of(tables, scopes, components)
    molecule_ids = None
    if UNFILTERED_SCOPE not in scopes:
        dimensions, molecule_ids = _prune_dimensions(dimensions, tables)
    if not can_broadcast(dimensions.molecules):
        salts = dimensions.hot_keys.salts("molregno")
        num_partitions = estimate_num_partitions(
            tables.activities, dimensions.assays, dimensions.molecules
        )
        molecules = _prepare_molecules(tables, molecule_ids, salts, num_partitions)
        dimensions = replace(
            dimensions, molecules=molecules, molecule_tasks=num_partitions
        )
    if for_grouping:
        dimensions = dimensions.for_grouping(tables.compound_structures)
    return dimensions.join(tables.activities)


def activity_view(tables: SourceTables, scope: Scope = UNFILTERED_SCOPE) -> DataFrame:
    """Return the 27-column measurement view for the targets in `scope`."""
    return flatten(tables, [scope]).select(*VIEW_COLUMNS)


def filter_exact_concentrations(view: DataFrame) -> DataFrame:
    """Keep the rows eligible for extraction: concentration measures with an exact value."""
    return view.filter(passes_rules("type", "relation", "value"))


def activity_view_strict(tables: SourceTables) -> DataFrame:
    """Return measurements on targets with known components, with depositor but no descriptors."""
    without_descriptors = replace(
        tables, compound_properties=tables.compound_properties.limit(0)
    )
    return flatten(without_descriptors, components="inner").select(*STRICT_DUMP_COLUMNS)


def count_join_outcomes(tables: SourceTables) -> DataFrame:
    """Count the measurements that flattening drops, keeps as one row or fans out, by cause."""
    component_counts = tables.target_components.groupBy("tid").agg(
        F.count("*").alias("components")
    )
    targets = (
        tables.target_dictionary.select("tid")
        .join(component_counts, "tid", "left")
        .fillna(0)
    )
    assays = lookup_join(tables.assays, targets, "tid", "left", ["assay_id"]).select(
        "assay_id", "components", F.lit(True).alias("has_assay")
    )
    molecules = (
        _select_presence_flag(tables.molecule_dictionary, "has_molecule")
        .join(
            _select_presence_flag(tables.compound_structures, "has_structure"),
            "molregno",
            "left",
        )
        .join(
            _select_presence_flag(tables.compound_properties, "has_properties"),
            "molregno",
            "full",
        )
    )
    hot_keys = _find_hot_keys(tables.activities)
    joined = lookup_join(
        tables.activities, assays, "assay_id", "left", hot_keys=hot_keys
    )
    joined = lookup_join(joined, molecules, "molregno", "left", hot_keys=hot_keys)
    drop_reason = (
        F.when(F.isnull("has_assay"), "no_assay")
        .when(F.isnull("components"), "no_target")
        .when(F.isnull("has_molecule"), "no_molecule")
        .when(F.isnull("has_structure"), "no_structure")
    )
    outcome = (
        drop_reason.when(F.col("components") == 0, "no_component")
        .when(F.col("components") == 1, "one_component")
        .otherwise("several_components")
    )
    counts = joined.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("activity_count"),
        F.sum(F.when(drop_reason.isNull(), F.greatest("components", F.lit(1)))).alias(
            "view_rows"
        ),
        F.count_if(F.isnull("has_properties")).alias("without_properties"),
    )
    return fill_missing_categories(
        counts, "outcome", JOIN_OUTCOMES, zeros=counts.columns[1:]
    )


def _find_hot_keys(activities: DataFrame) -> HotKeyDetector:
    return HotKeyDetector(activities, "assay_id", "molregno")


def _prepare_molecules(
    tables: SourceTables,
    molecule_ids: DataFrame | None = None,
    salts: Column | None = None,
    num_partitions: int = 0,
) -> DataFrame:
    """Return molecules with a structure, optionally filtered to broadcastable `molecule_ids`.

    Given the `salts` and `num_partitions` of the measurement join, the three tables are
    co-partitioned with that join, so each is shuffled once and no task holds an entire table.
    """
    sources = (
        tables.compound_structures,
        tables.compound_properties,
        tables.molecule_dictionary,
    )
    if molecule_ids is not None:
        sources = [
            df.join(F.broadcast(molecule_ids), "molregno", "left_semi")
            for df in sources
        ]
    structures, properties, dictionary = (
        replicate_by_salt(df, salts) for df in sources
    )
    properties = with_shuffle_hash_hint(properties, num_partitions)
    dictionary = with_shuffle_hash_hint(dictionary, num_partitions)
    join_keys = _get_molecule_join_keys(structures)
    return join_properties(
        repartition_for_join(structures, join_keys, num_partitions), properties
    ).join(dictionary, join_keys)


def _get_molecule_join_keys(df: DataFrame) -> list[str]:
    return ["molregno", SALT] if SALT in df.columns else ["molregno"]


def _prune_dimensions(
    dimensions: Dimensions, tables: SourceTables
) -> tuple[Dimensions, DataFrame | None]:
    """Materialize large dimensions after scope filtering to check whether they can be broadcast.

    If both the in-scope assays and the IDs of their molecules can be broadcast, out-of-scope
    measurements and molecules need not be shuffled. Returns the dimensions along with the molecule
    IDs in that case, or with None otherwise.
    """
    if not can_broadcast(dimensions.assays):
        dimensions = replace(
            dimensions, assays=materialize(dimensions.assays, "assays")
        )
    if can_broadcast(dimensions.molecules) or not can_broadcast(dimensions.assays):
        return dimensions, None
    scoped_activities = tables.activities.join(
        F.broadcast(dimensions.assays), "assay_id", "left_semi"
    )
    molecule_ids = materialize(
        scoped_activities.select("molregno").distinct(), "measured-molecules"
    )
    return replace(dimensions, hot_keys=_find_hot_keys(scoped_activities)), (
        molecule_ids if can_broadcast(molecule_ids) else None
    )


def _select_presence_flag(df: DataFrame, flag_col: str) -> DataFrame:
    return df.select("molregno", F.lit(True).alias(flag_col))
