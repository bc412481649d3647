"""Helpers for running vectorised Python functions over partitions in size-bounded chunks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayframe.llm.arrays import find_run_offsets
from assayframe.sources import storage
from assayframe.sources.scratch import scratch_path

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]
BatchIterator = Iterator[pa.RecordBatch]

MEGABYTE = 1024 * 1024

# Per-row overhead added to the text size, so chunks of empty texts are also bounded.
_ROW_BYTES = 64

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_NAME = "assayframe"
_ARCHIVE_NAME = f"{_PACKAGE_NAME}-workers.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    chunk_bytes: int = MEGABYTE,
    weigh: str = "text",
) -> DataFrame:
    """Apply `func` to each chunk. It must return columns by name, with any number of rows."""
    return map_stream(df, lambda chunks: map(func, chunks), schema, chunk_bytes, weigh)


def map_stream(
    df: DataFrame,
    func: Callable[[BatchIterator], Iterable[ColumnBatch]],
    schema: str,
    chunk_bytes: int = MEGABYTE,
    weigh: str = "text",
) -> DataFrame:
    """Stream each partition's chunks in order through `func`, which may keep state between them.

    Each chunk holds about `chunk_bytes` of the column named by `weigh`. Larger rows are not split.
    """
    _ship_package(df.sparkSession)
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: BatchIterator) -> BatchIterator:
        for columns in func(_rechunk(batches, chunk_bytes, weigh)):
            yield pa.record_batch(
                [_to_arrow_array(columns[f.name], f.type) for f in arrow_schema],
                schema=arrow_schema,
            )
            _release_freed_memory()
        _release_freed_memory()

    return df.mapInArrow(process_partition, spark_schema)


def groups(chunks: BatchIterator, *keys: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key, rows) groups from sorted chunks. A group spanning chunks is yielded in parts."""
    for chunk in chunks:
        key_columns = [chunk[key].to_numpy() for key in keys]
        offsets = find_run_offsets(*key_columns)
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield tuple(int(column[start]) for column in key_columns), chunk.slice(
                start, end - start
            )


def _rechunk(batches: BatchIterator, chunk_bytes: int, weigh: str) -> BatchIterator:
    buffer, remaining_bytes = [], chunk_bytes
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[weigh]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        while len(row_sizes):
            num_rows = int(np.searchsorted(np.cumsum(row_sizes), remaining_bytes)) + 1
            buffer.append(batch.slice(0, num_rows))
            remaining_bytes -= row_sizes[:num_rows].sum()
            batch = batch.slice(num_rows)
            row_sizes = row_sizes[num_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], chunk_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _release_freed_memory() -> None:
    """Release unused memory to the OS.

    Workers are reused across tasks, and Arrow and the C allocator cannot share freed memory.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless a limit is already configured.

    Batches are copied several times in transfer to Python, so Spark's 64 MB default is memory-heavy.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 4 * MEGABYTE)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so they do not need it installed."""
    with _SHIP_PACKAGE_LOCK:
        if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files(_PACKAGE_NAME), _PACKAGE_NAME
            ):
                archive.writestr(name, source)
        staging_dir = scratch_path(spark, "package")
        storage.write_bytes(spark, f"{staging_dir}/{_ARCHIVE_NAME}", buffer.getvalue())
        storage.delete_on_exit(spark, staging_dir)
        spark.sparkContext.addPyFile(f"{staging_dir}/{_ARCHIVE_NAME}")


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
