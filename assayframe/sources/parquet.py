"""Read and write Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_WRITE_OPTIONS = {
    # Always write the success marker: restarts use it to distinguish complete from partial output.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
    # The default zstd level uses the first match it finds, which is rarely the longest in documents.
    "parquet.compression.codec.zstd.level": "7",
}


def parquet_scan(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or folder, inferring the schema if none is given."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def parquet_sink(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace: bool = True,
    compact: bool = False,
) -> DataFrame:
    """Write `df` to Parquet, overwriting existing output by default, and read it back.

    `compact` overrides the session's codec with Zstandard, which suits long, similar strings.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists").options(
        **_WRITE_OPTIONS
    )
    writer.parquet(
        path, partitionBy=list(partition_by), compression="zstd" if compact else None
    )
    stored_df = parquet_scan(df.sparkSession, path, df.schema)
    return stored_df.select(*df.columns) if partition_by else stored_df


def dataset_sink(df: DataFrame, path: str) -> DataFrame:
    """Write a dataset of graph documents, overwriting existing output, and read it back."""
    return parquet_sink(df, path, compact=True)
