"""Streaming Parquet file sources and fault-tolerant sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from assayframe.sources.keyed_table import KeyedTable
from assayframe.sources.parquet import parquet_scan
from assayframe.sources.schemas import table_schema
from assayframe.sources.tables import normalize_numeric_columns


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output table.

    The table and the checkpoint share a parent directory. A new job on the same directory resumes
    from that checkpoint.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a streaming query that processes new files at the given trigger interval."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession, folder: str, table_name: str, batch_bytes: int = 8 * 1024**3
) -> DataFrame:
    """Stream `<folder>/<table_name>.parquet` with its declared schema, normalizing numeric columns.

    `batch_bytes` splits a backlog into micro-batches, which limits the load on each task.
    """
    reader = spark.readStream.schema(table_schema(table_name)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob pattern so that the path can be either a single file or a directory.
    return normalize_numeric_columns(
        reader.parquet(f"{folder}/{{{table_name}.parquet}}")
    )


def append_to(df: DataFrame, folder: str) -> StreamJob:
    """Append a stream to `<folder>/table`. The sink's metadata log ensures exactly-once writes."""
    path = f"{folder}/table"
    writer = _checkpointed_writer(df, folder).format("parquet").option("path", path)
    return StreamJob(writer, lambda: parquet_scan(df.sparkSession, path, df.schema))


def upsert_into(df: DataFrame, folder: str, keys: Sequence[str]) -> StreamJob:
    """Upsert a streaming aggregate into `<folder>/table`, writing only changed rows.

    Upserts are idempotent, so replaying a micro-batch after a restart is safe.
    """
    spark = df.sparkSession
    table = KeyedTable(spark, f"{folder}/table", keys)

    def read_output() -> DataFrame:
        return (
            spark.createDataFrame([], df.schema)
            if table.version() is None
            else table.read()
        )

    return for_each_batch(df, folder, table.commit, read_output)


def for_each_batch(
    df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame], object],
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Pass each micro-batch of new or updated rows to `process_batch`, which must be idempotent."""
    writer = (
        _checkpointed_writer(df, folder)
        .outputMode("update")
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
    )
    return StreamJob(writer, read_output)


def _checkpointed_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
