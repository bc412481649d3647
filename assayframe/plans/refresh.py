"""Measurement and consensus tables that are updated incrementally from a revision log."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.defaults import CURATED_COLUMNS, LABEL, REPLICATE_KEYS
from assayframe.operators.cleaning import clean_measurements
from assayframe.operators.flatten import Dimensions
from assayframe.operators.partitioning import lookup_join
from assayframe.operators.replicates import fill_null_keys, reconcile_replicates
from assayframe.operators.revisions import diff_consensus, get_newer_revisions
from assayframe.sources.keyed_table import DELETED_COLUMN, KeyedTable
from assayframe.sources.schemas import ACTIVITY_COLUMNS
from assayframe.sources.scratch import materialize, temporary_scratch
from assayframe.sources.tables import SourceTables


class ActivityStore:
    """A copy of the measurement table into which revisions are merged.

    Each row stores its revision, and a withdrawn measurement is kept as a tombstone. This makes
    duplicate revisions, and revisions that arrive after a newer one, no-ops.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ["activity_id"])

    def initialize(self, activities: DataFrame) -> None:
        """Load the initial measurements, unless the table is already initialized."""
        if self.table.version() is None:
            initial_df = activities.select(
                F.lit(None).cast("bigint").alias("revision_id"),
                F.lit(None).cast("timestamp_ntz").alias("revised_at"),
                F.lit(False).alias("withdrawn"),
                *ACTIVITY_COLUMNS,
            )
            self.table.commit(initial_df)

    def merge(self, revisions: DataFrame) -> None:
        """Upsert and soft-delete measurements in a single atomic commit."""
        self.table.commit(get_newer_revisions(revisions, self.table.read()))

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-withdrawn measurements, each with the `revision_id` that wrote it."""
        active_df = self.table.read(version).filter(~F.col("withdrawn"))
        return active_df.select(*ACTIVITY_COLUMNS, "revision_id")


class ConsensusStore:
    """A curated table, updated incrementally to match a full rebuild from its `ActivityStore`.

    Each version shares the number of the measurement version it was built from. If a job stops
    between the two commits, the next refresh can therefore determine which changes are pending.
    """

    def __init__(
        self,
        tables: SourceTables,
        folder: str,
        columns: Sequence[str] = CURATED_COLUMNS,
    ) -> None:
        spark = tables.activities.sparkSession
        self.sources = tables
        self.dimensions = Dimensions.of(tables).stored()
        self.columns = columns
        self.activities = ActivityStore(spark, f"{folder}/activities")
        self.table = KeyedTable(spark, f"{folder}/consensus", REPLICATE_KEYS)

    def initialize(self) -> None:
        """Write the source measurements and their consensus, unless already initialized."""
        self.activities.initialize(self.sources.activities)
        self.refresh()

    def apply(self, revisions: DataFrame) -> None:
        """Merge revisions into the measurements and refresh the consensus."""
        self.activities.merge(revisions)
        self.refresh()

    def refresh(self) -> None:
        """Recompute the replicate groups affected by measurement changes since the last refresh."""
        from_version = self.table.version()
        to_version = self.activities.table.version()
        if from_version == to_version:
            return
        current_df = self.activities.read(to_version)
        if from_version is None:
            dimensions = self.dimensions.for_grouping(self.dimensions.molecules)
            self.table.commit(self._reconcile(dimensions.join(current_df)), to_version)
            return
        with temporary_scratch(current_df.sparkSession):
            affected_groups = self._touched_groups(from_version, to_version)
            recomputed_df = self._reconcile(
                self._possible_members(affected_groups, current_df)
            )
            changes_df = affected_groups.join(
                recomputed_df, list(REPLICATE_KEYS), "left"
            )
            self.table.commit(
                changes_df.withColumn(DELETED_COLUMN, F.isnull(LABEL)), to_version
            )

    def changes_since(self, version: int) -> DataFrame:
        """Return the labels added, removed or updated since the given consensus version."""
        old_df = self.table.read(version)
        latest_version = self.table.version()
        if latest_version == version:
            return diff_consensus(old_df.limit(0), old_df.limit(0))
        changes_df = self.table.changes(version, latest_version)
        replaced_df = old_df.join(changes_df, list(REPLICATE_KEYS), "left_semi")
        return diff_consensus(replaced_df, changes_df.filter(~F.col(DELETED_COLUMN)))

    def _reconcile(self, flattened_df: DataFrame) -> DataFrame:
        return reconcile_replicates(clean_measurements(flattened_df)).select(
            *self.columns
        )

    def _touched_groups(self, from_version: int, to_version: int) -> DataFrame:
        changes_df = self.activities.table.changes(from_version, to_version)
        before_df = self.activities.read(from_version).join(
            changes_df, "activity_id", "left_semi"
        )
        after_df = changes_df.filter(~F.col("withdrawn")).select(*before_df.columns)
        affected_df = materialize(before_df.union(after_df), "revised")
        cleaned_df = clean_measurements(self._flatten_few(affected_df))
        groups = (
            fill_null_keys(cleaned_df, REPLICATE_KEYS)
            .select(*REPLICATE_KEYS)
            .distinct()
        )
        return materialize(groups, "touched-groups")

    def _flatten_few(self, activities: DataFrame) -> DataFrame:
        """Join a small batch to the dimensions, pre-filtering molecules to avoid shuffling that table."""
        molecules = _semi_join(
            self.dimensions.molecules, activities, "molregno", "molregno"
        )
        return replace(self.dimensions, molecules=molecules).join(activities)

    def _possible_members(self, groups: DataFrame, activities: DataFrame) -> DataFrame:
        """Flatten only the measurements whose molecules could belong to the given groups."""
        join_key = "standard_inchi_key"
        molecules = _semi_join(
            fill_null_keys(self.dimensions.molecules, [join_key]),
            groups,
            join_key,
            "molregno",
        )
        molecules = materialize(molecules, "touched-molecules")
        candidates_df = _semi_join(activities, molecules, "molregno", "activity_id")
        return replace(self.dimensions, molecules=molecules).join(candidates_df)


def _semi_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, id_col: str
) -> DataFrame:
    return lookup_join(
        left_df, right_df.select(join_key).distinct(), join_key, "left_semi", [id_col]
    )
