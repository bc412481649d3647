"""Load raw CSV exports of other databases, from files or from a table with one record per row."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayframe.functions.csv_fields import parse_field, split_record, unquote
from assayframe.operators.partitioning import spread
from assayframe.operators.projection import with_non_inlined_columns
from assayframe.session import run_concurrently
from assayframe.sources.csv_records import read_records
from assayframe.sources.parquet import parquet_sink
from assayframe.sources.schemas import DUMP_COLUMNS, flat_schema
from assayframe.sources.scratch import materialize, temporary_scratch

HEADER = ",".join(DUMP_COLUMNS)


class LoadedDump(NamedTuple):
    """The stored tables of an export: typed rows, and malformed records with their `reason`."""

    measurements: DataFrame
    quarantine: DataFrame


def parse_dump(records_df: DataFrame, partition_key: str = "record_id") -> DataFrame:
    """Parse `csv_text` into 27 typed columns and add a rejection `reason`.

    `reason` is null for a valid measurement. Otherwise it is `header`, `null_record`,
    `bad_quoting`, `wrong_field_count` or `no_activity_id`.
    """
    text, fields = F.col("csv_text"), F.col("fields")
    typed_cols = {
        field.name: parse_field(F.get(fields, position), field.dataType)
        for position, field in enumerate(StructType.fromDDL(flat_schema(DUMP_COLUMNS)))
    }
    reason = (
        F.when(text.isNull(), "null_record")
        .when(text == HEADER, "header")
        .when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != len(DUMP_COLUMNS), "wrong_field_count")
        .when(F.isnull("activity_id"), "no_activity_id")
    )
    split_df = with_non_inlined_columns(
        spread(records_df, partition_key),
        fields=F.transform(split_record(text), unquote),
    )
    return split_df.withColumns(typed_cols).withColumn("reason", reason).drop("fields")


def parse_dump_measurements(records_df: DataFrame) -> DataFrame:
    """Return `record_id` and the 27 typed columns for each valid measurement record."""
    return (
        parse_dump(records_df)
        .filter(F.isnull("reason"))
        .select("record_id", *DUMP_COLUMNS)
    )


def load_dump(records_df: DataFrame, output_dir: str) -> DataFrame:
    """Write typed rows to `measurements` and malformed records to `quarantine`.

    Returns the stored measurements.
    """
    return _write_parsed_dump(
        parse_dump(records_df), ["record_id"], output_dir
    ).measurements


def load_dump_files(
    spark: SparkSession, path: str, output_dir: str, crlf: bool = False
) -> LoadedDump:
    """Like `load_dump`, but read a CSV file or a folder of CSV files in parallel.

    Both tables include each record's `file`, `first_line` and `line_count`.
    """
    with temporary_scratch(spark):
        parsed_df = parse_dump(
            read_records(spark, path, len(DUMP_COLUMNS), crlf), "first_line"
        )
        return _write_parsed_dump(
            parsed_df, ["file", "first_line", "line_count"], output_dir
        )


def _write_parsed_dump(
    parsed_df: DataFrame, keys: list[str], output_dir: str
) -> LoadedDump:
    """Write both tables from a single parse, keeping raw text only for rejected records."""
    reason = F.col("reason")
    with temporary_scratch(parsed_df.sparkSession):
        raw_text = F.when(reason.isNotNull(), F.col("csv_text"))
        staged_df = materialize(parsed_df.withColumn("csv_text", raw_text), "parsed")
        tables = {
            "measurements": staged_df.filter(reason.isNull()).select(
                *keys, *DUMP_COLUMNS
            ),
            "quarantine": staged_df.filter(reason != "header").select(
                *keys, "csv_text", "reason"
            ),
        }
        writes = {
            name: partial(parquet_sink, tables[name], f"{output_dir}/{name}")
            for name in tables
        }
        return LoadedDump(**run_concurrently(parsed_df.sparkSession, writes))
