"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by multiple actions are materialized there as Parquet. Unlike caching, this survives
executor loss, and unlike an RDD checkpoint it keeps column pruning and accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayframe.sources import storage
from assayframe.sources.parquet import parquet_sink

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TEMPORARY_TABLES: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may do without the setting: a folder on one machine of a cluster would
    be invisible to the others.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if shared_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="assayframe-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Materialize the DataFrame as a new scratch table so that it is computed only once.

    The table is deleted when the enclosing `temporary_scratch` exits, or else on application exit.
    """
    with _scratch_table_path(df.sparkSession, purpose) as path:
        return parquet_sink(df, path, partition_by, replace=False, compact=compact)


def materialize_buckets(
    df: DataFrame, purpose: str, num_buckets: int, *keys: str
) -> DataFrame:
    """Materialize a bucketed scratch table that can be joined on `keys` without shuffling it.

    Spark reads bucketing metadata only from its catalog, so the files are registered as an
    external table until the returned DataFrame has been resolved.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    with _scratch_table_path(spark, purpose) as path:
        writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
        writer.saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. They must not be read afterwards."""
    scratch_paths: list[str] = []
    token = _TEMPORARY_TABLES.set(scratch_paths)
    try:
        yield
    finally:
        _TEMPORARY_TABLES.reset(token)
        for path in scratch_paths:
            storage.delete(spark, path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def _scratch_table_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield an output path for a scratch table and register it for cleanup."""
    path = scratch_path(spark, purpose)
    cleanup_paths = _TEMPORARY_TABLES.get()
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    with _shuffle_cleanup_enabled(spark):
        yield path
    if cleanup_paths is None:
        storage.delete_on_exit(spark, path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes, without waiting for garbage collection.

    Only the caller that enabled the setting disables it, so concurrent threads leave the original
    value in place.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)
