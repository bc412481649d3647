"""Readers for the source tables, stored in a directory as one Parquet file or dataset each."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from assayframe.operators.partitioning import spread
from assayframe.operators.projection import decimals_to_double, nan_to_null
from assayframe.sources.parquet import parquet_scan
from assayframe.sources.schemas import table_schema


@dataclass(frozen=True)
class SourceTables:
    """The measurement fact table and its seven assay, target and molecule dimension tables."""

    activities: DataFrame
    assays: DataFrame
    target_dictionary: DataFrame
    target_components: DataFrame
    component_sequences: DataFrame
    molecule_dictionary: DataFrame
    compound_structures: DataFrame
    compound_properties: DataFrame


SOURCE_TABLE_NAMES = tuple(field.name for field in fields(SourceTables))


def normalize_numeric_columns(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, and cast decimals to double."""
    return decimals_to_double(nan_to_null(df))


def read_raw_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `<folder>/<table_name>.parquet` with its declared schema, without normalizing values."""
    return parquet_scan(
        spark, f"{folder}/{table_name}.parquet", table_schema(table_name)
    )


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table and normalize its numeric columns."""
    return normalize_numeric_columns(read_raw_table(spark, folder, table_name))


def read_source_tables(spark: SparkSession, folder: str) -> SourceTables:
    """Read all eight source tables and normalize their numeric columns."""
    tables = {name: read_table(spark, folder, name) for name in SOURCE_TABLE_NAMES}
    tables["activities"] = spread(tables["activities"], "activity_id")
    return SourceTables(**tables)
