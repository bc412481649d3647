"""Timestamped run folders and the manifests that downstream jobs use to locate datasets."""

from collections.abc import Collection, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from assayframe.sources import storage
from assayframe.sources.parquet import parquet_scan, parquet_sink
from assayframe.sources.scratch import create_literal_df

_MANIFEST_SCHEMA = """
    variant string, target_scope string, organism_scope string, feature_mode string,
    uri string, path string, row_count bigint
"""


class ManifestEntry(NamedTuple):
    """A fully written dataset, with its stable `uri` and its `path` relative to the output root."""

    variant: str
    target_scope: str
    organism_scope: str
    feature_mode: str
    uri: str
    path: str
    row_count: int


class Manifest:
    """The datasets published by a run, with at most one entry per variant.

    Every change is written as a new version and readers use the latest committed one, so an
    interrupted write causes no data loss.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.path = f"{folder}/manifest"

    def read(self) -> list[ManifestEntry]:
        """Return the manifest entries, or an empty list if the run has not been published."""
        latest_version = max(
            storage.list_committed_folders(self.spark, self.path), default=None
        )
        if latest_version is None:
            return []
        manifest_df = parquet_scan(
            self.spark, f"{self.path}/{latest_version}", _MANIFEST_SCHEMA
        )
        return [ManifestEntry(*row) for row in manifest_df.collect()]

    def announce(self, entries: Sequence[ManifestEntry]) -> DataFrame:
        """Upsert entries by variant and return the updated manifest."""
        by_variant = {entry.variant: entry for entry in [*self.read(), *entries]}
        return self._write(by_variant.values())

    def withdraw(self, variants: Collection[str]) -> None:
        """Remove the entries for datasets that are about to be rewritten."""
        if entries := self.read():
            self._write([entry for entry in entries if entry.variant not in variants])

    def _write(self, entries: Collection[ManifestEntry]) -> DataFrame:
        existing_versions = filter(
            str.isdigit, storage.list_names(self.spark, self.path)
        )
        version = max(map(int, existing_versions), default=0) + 1
        manifest_df = create_literal_df(self.spark, entries, _MANIFEST_SCHEMA)
        return parquet_sink(manifest_df, f"{self.path}/{version:08d}", replace=False)


def run_folder(run_time: datetime) -> str:
    """Return a run's folder relative to the output root. Naive datetimes are treated as UTC."""
    utc_time = run_time.astimezone(timezone.utc) if run_time.tzinfo else run_time
    return f"runs/{utc_time:%Y-%m-%d}/{utc_time:%Y%m%dT%H%M%S}"


def resolve_dataset(spark: SparkSession, root: str, uri: str) -> str:
    """Resolve a URI such as `dataset://human_meta` to the path of its latest published dataset."""
    for day in reversed(storage.list_names(spark, f"{root}/runs")):
        for run in reversed(storage.list_names(spark, f"{root}/runs/{day}")):
            for entry in Manifest(spark, f"{root}/runs/{day}/{run}").read():
                if entry.uri == uri:
                    return f"{root}/{entry.path}"
    raise LookupError(f"no run under {root} announces {uri}")
