"""Upserts and deletes on plain Parquet, for clusters without a table format.

A table is a folder of immutable, uniquely named snapshots and change sets, each visible only once
its success marker exists. An interrupted write therefore leaves the previous version readable, and
the cost of a commit is proportional to its changes. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.sources import storage
from assayframe.sources.parquet import parquet_sink

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"

# Compact change sets into a new snapshot at this count, or above this fraction of snapshot size.
_MAX_CHANGE_SETS = 32
_MAX_CHANGE_RATIO = 0.5


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with one current row per primary key. The `keys` must be non-null."""

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max(
            [*self._folders("snapshot"), *self._folders("changes")], default=None
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest."""
        version = self.version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        base_version, snapshot_path = max(
            item for item in self._folders("snapshot").items() if item[0] <= version
        )
        snapshot_df = self.spark.read.parquet(snapshot_path)
        if base_version == version:
            return snapshot_df
        changes_df = self.changes(base_version, version)
        unchanged_df = snapshot_df.join(
            changes_df.select(*self.keys), list(self.keys), "left_anti"
        )
        upserts_df = changes_df.filter(~F.col(DELETED_COLUMN))
        return unchanged_df.select(*snapshot_df.columns).union(
            upserts_df.select(*snapshot_df.columns)
        )

    def changes(self, after_version: int, end_version: int) -> DataFrame:
        """Return each key's latest change and `_deleted` flag in `(after_version, end_version]`."""
        paths = [
            path
            for v, path in self._folders("changes").items()
            if after_version < v <= end_version
        ]
        changes_df = self.spark.read.parquet(*paths)
        if len(paths) > 1:
            value_cols = [name for name in changes_df.columns if name not in self.keys]
            latest_change = F.max_by(F.struct(*value_cols), _VERSION_COLUMN).alias(
                "last"
            )
            changes_df = (
                changes_df.groupBy(*self.keys)
                .agg(latest_change)
                .select(*self.keys, "last.*")
            )
        return changes_df.drop(_VERSION_COLUMN)

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Upsert one row per key, or delete the key if the optional `_deleted` column is true.

        Returns the committed version, which is auto-incremented unless `version` is given.
        """
        latest_version = self.version()
        next_version = 0 if latest_version is None else latest_version + 1
        version = next_version if version is None else version
        if version < next_version:
            raise ValueError(
                f"version {version} is not after version {latest_version} of {self.path}"
            )

        changes_df = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, F.lit(False))
        )
        if latest_version is None:
            self._write(
                "snapshot",
                version,
                changes_df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN),
            )
            return version
        self._write(
            "changes", version, changes_df.withColumn(_VERSION_COLUMN, F.lit(version))
        )
        if self._needs_snapshot():
            self._write("snapshot", version, self.read(version))
        return version

    def _needs_snapshot(self) -> bool:
        base_version, snapshot_path = max(self._folders("snapshot").items())
        pending_paths = [
            path
            for version, path in self._folders("changes").items()
            if version > base_version
        ]
        pending_bytes = sum(
            storage.get_size_bytes(self.spark, path) for path in pending_paths
        )
        threshold_bytes = _MAX_CHANGE_RATIO * storage.get_size_bytes(
            self.spark, snapshot_path
        )
        return len(pending_paths) >= _MAX_CHANGE_SETS or pending_bytes > threshold_bytes

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        output_dir = f"{self.path}/{kind}-{version:08d}-{uuid.uuid4().hex}"
        parquet_sink(df, output_dir, replace=False, compact=True)

    def _folders(self, kind: str) -> dict[int, str]:
        names = storage.list_committed_folders(self.spark, self.path)
        matches = filter(
            None, (re.fullmatch(rf"{kind}-(\d+)-\w+", name) for name in names)
        )
        return {int(match[1]): f"{self.path}/{match[0]}" for match in matches}
