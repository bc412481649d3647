"""Shared intermediate DataFrames used as inputs to most queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.defaults import IS_PARSEABLE, REPLICATE_KEYS, SMILES
from assayframe.operators.cleaning import clean_measurements, filter_validity
from assayframe.operators.flatten import activity_view, flatten
from assayframe.operators.graphs import with_parseable_flag
from assayframe.operators.partitioning import spread
from assayframe.operators.replicates import reconcile_replicates
from assayframe.operators.scopes import UNFILTERED_SCOPE, Scope
from assayframe.sources.dump import parse_dump_measurements
from assayframe.sources.scratch import materialize
from assayframe.sources.tables import read_raw_table, read_source_tables, read_table

# Composite key of the curated table.
ROW_ID = ("activity_id", "organism")


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat view of all measurements."""
    return activity_view(read_source_tables(spark, data_dir))


def read_trusted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat view, excluding measurements that curators flagged as invalid."""
    return filter_validity(view(spark, data_dir))


def clean(
    spark: SparkSession,
    data_dir: str,
    scopes: Sequence[Scope] = (UNFILTERED_SCOPE,),
    for_grouping: bool = False,
) -> DataFrame:
    """Return the cleaned measurements for each scope. See `flatten` for `for_grouping`."""
    tables = read_source_tables(spark, data_dir)
    return clean_measurements(flatten(tables, scopes, for_grouping=for_grouping))


def curated(
    spark: SparkSession,
    data_dir: str,
    scopes: Sequence[Scope] = (UNFILTERED_SCOPE,),
    readability: bool = False,
) -> DataFrame:
    """Build the curated table for each scope, with the `IS_PARSEABLE` flag if `readability` is set."""
    tables = read_source_tables(spark, data_dir)
    flat_df = flatten(
        with_parseable_flag(tables) if readability else tables,
        scopes,
        for_grouping=True,
    )
    return reconcile_replicates(clean_measurements(flat_df), [*REPLICATE_KEYS, "scope"])


def materialize_curated(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    scopes: Sequence[Scope] = (UNFILTERED_SCOPE,)
) -> DataFrame:
    """Materialize the selected curated columns to avoid recomputing them on repeated scans."""
    curated_df = curated(spark, data_dir, scopes, readability=IS_PARSEABLE in columns)
    return materialize(curated_df.select(*dict.fromkeys(columns)), "curated")


def read_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the structure of each molecule."""
    return spread(read_table(spark, data_dir, "compound_structures"), "molregno")


def read_all_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the catalogue and deposited structures, with the source table name as `origin`."""
    catalogue_df, deposited_df = (
        read_table(spark, data_dir, table).select(F.lit(table), "molregno", smiles_col)
        for table, smiles_col in (
            ("compound_structures", SMILES),
            ("deposited_structures", "smiles"),
        )
    )
    return spread(
        catalogue_df.union(deposited_df).toDF("origin", "molregno", SMILES), "molregno"
    )


def dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV export into typed rows."""
    return parse_dump_measurements(read_table(spark, data_dir, "dump_records"))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived datasets, preserving NaN and infinite labels so audits can detect them."""
    return read_raw_table(spark, data_dir, "archived_datasets")
