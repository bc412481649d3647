"""Command-line interface: run `python -m assayframe <command>` or `spark-submit __main__.py`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from assayframe.operators.chemistry import checked_documents
from assayframe.operators.encoding import MAX_INDICATORS
from assayframe.operators.graphs import written_documents
from assayframe.operators.scopes import ORGANISM_SCOPES, TARGETS
from assayframe.plans.dataset import (
    FEATURE_MODES,
    build_dataset,
    build_dataset_from_database,
)
from assayframe.plans.exploration import profile_files
from assayframe.plans.inspection import StoredDatasets
from assayframe.plans.runs import publish_run
from assayframe.queries.catalog import discover_queries
from assayframe.queries.extraction import dump_file_records
from assayframe.session import build_session
from assayframe.sources.jdbc import Database, read_database_tables
from assayframe.sources.parquet import parquet_sink
from assayframe.sources.tables import read_source_tables

_MAX_DISPLAY_ROWS = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Arguments are validated before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "run" and options.resume and options.run_time is None:
        parser.error("--resume needs the --run-time of the run that stopped")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("assayframe").setLevel(logging.INFO)
    options.run(build_session(f"assayframe-{options.command}"), options)


def _build_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build one dataset."""
    dataset_args = options.output_path, options.target, options.organism_scope
    dataset_kwargs = {
        "feature_mode": options.feature_mode,
        **_get_dataset_options(options),
    }
    if options.data_dir:
        build_dataset(
            read_source_tables(spark, options.data_dir), *dataset_args, **dataset_kwargs
        )
    else:
        build_dataset_from_database(
            spark, _get_database_config(options), *dataset_args, **dataset_kwargs
        )


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and publish all eight dataset variants in a dated directory."""
    if options.data_dir:
        tables = read_source_tables(spark, options.data_dir)
    else:
        tables = read_database_tables(spark, _get_database_config(options))
    run_time = options.run_time or datetime.now(timezone.utc)
    run_kwargs = {"resume": options.resume, **_get_dataset_options(options)}
    publish_run(tables, options.output_root, run_time, **run_kwargs).show(
        truncate=False
    )


def _load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a CSV export into a typed table and quarantine malformed records."""
    records_df = dump_file_records(
        spark, options.csv, options.output_path, options.crlf
    )
    records_df.groupBy("status").count().show()


def _explore_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a CSV export and write data profiling reports."""
    profile_files(spark, options.csv, options.output_path, options.crlf).show(
        truncate=False
    )


def _audit_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Inspect stored datasets."""
    datasets = StoredDatasets(spark, options.paths)
    if options.reports:
        summary_df = datasets.write_reports(options.reports)["summary"]
    else:
        summary_df = datasets.summary()
    summary_df.show(len(options.paths), truncate=False)


def _query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query."""
    query = discover_queries()[options.name]
    if options.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} stores nothing itself; use --save for its result"
        )
    output_kwargs = {"output": options.output} if options.output else {}
    result_df = query(spark, options.data_dir, **output_kwargs)
    if options.save:
        result_df = parquet_sink(result_df, options.save)
    result_df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _get_dataset_options(options: argparse.Namespace) -> dict[str, Any]:
    graph_builder = checked_documents if options.check_chemistry else written_documents
    return {"graphs": graph_builder, "max_indicators": options.max_indicators}


def _get_database_config(options: argparse.Namespace) -> Database:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    column_mapping = dict(options.jdbc_column)
    return Database(
        options.jdbc_url, properties, column_mapping, options.jdbc_connections
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "assayframe", description="Curate bioactivity measurements."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    handlers = dict(
        build=_build_command,
        run=_run_command,
        load=_load_command,
        explore=_explore_command,
        audit=_audit_command,
        query=_query_command,
    )
    for name, handler in handlers.items():
        subparsers.add_parser(name, help=handler.__doc__).set_defaults(run=handler)
    build, run, load, explore, audit, query = subparsers.choices.values()

    for command in build, run:
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--data-dir", help="folder with the source tables as Parquet"
        )
        source_group.add_argument("--jdbc-url", help="database with the source tables")
        command.add_argument(
            "--jdbc-properties", type=Path, help="JSON file with the credentials"
        )
        command.add_argument(
            "--jdbc-column",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "STORED_NAME"),
            help="a column that the database calls differently",
        )
        command.add_argument(
            "--jdbc-connections", type=int, default=8, help="reads per table"
        )
        command.add_argument(
            "--check-chemistry", action="store_true", help="check valences, rings"
        )
        command.add_argument(
            "--max-indicators",
            type=int,
            default=MAX_INDICATORS,
            help="fail rather than write more indicator columns than this",
        )

    build.add_argument("--output-path", required=True)
    build.add_argument("--target", choices=TARGETS, default="ALL")
    build.add_argument("--organism-scope", choices=ORGANISM_SCOPES, default="HUMAN")
    build.add_argument("--feature-mode", choices=FEATURE_MODES, default="WITH_METADATA")

    run.add_argument("--output-root", required=True)
    run.add_argument(
        "--run-time", type=datetime.fromisoformat, help="in UTC; by default now"
    )
    run.add_argument(
        "--resume", action="store_true", help="keep this run's complete datasets"
    )

    for command in load, explore:
        command.add_argument(
            "--csv", required=True, help="file or folder in the 27-column layout"
        )
        command.add_argument(
            "--crlf", action="store_true", help="the files have Windows line ends"
        )
        command.add_argument("--output-path", required=True)

    audit.add_argument("paths", nargs="+")
    audit.add_argument(
        "--reports", help="folder for types, previews, statistics and organisms"
    )

    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--data-dir", required=True)
    query.add_argument(
        "--output", help="where the query keeps the tables that it stores"
    )
    query.add_argument("--save", help="where to write the result as Parquet")
    return parser
