"""Tests for batch job outputs, including failure handling and reruns."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from assayframe import cli
from assayframe.plans import runs
from assayframe.plans.dataset import VARIANTS, build_dataset
from assayframe.queries import archive, cleaning_sql, datasets, updates
from assayframe.session import run_concurrently
from assayframe.sources import run_folders
from assayframe.sources.parquet import parquet_sink
from assayframe.sources.run_folders import (
    ManifestEntry,
    Manifest,
    resolve_dataset,
    run_folder,
)
from assayframe.sources.tables import read_source_tables
from tests.compare import assert_same_rows, assert_same_table, to_rows, run_sql

RUN_TIME = datetime(2025, 4, 1, 6, 30)
GRAPH_VARIANTS = [variant for variant in VARIANTS if not variant.has_metadata]


@pytest.fixture
def tables(spark, sample_dir):
    return read_source_tables(spark, sample_dir)


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_dataset_schema_report_and_overwrite(spark, sample_dir, tables, tmp_path):
    result = build_dataset(tables, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path))
    assert output_df.columns[:4] == [
        "canonical_smiles",
        "target",
        "graph_data",
        "registry_id",
    ]
    assert {"type_IC50", "org_Homo sapiens"} <= set(output_df.columns)
    assert not set(result.report["pruned_columns"]) & set(output_df.columns)
    assert result.report["top_organisms"][0] == "Homo sapiens"
    assert len(result.report["worst_conflicts"]) == 3
    human_sql = f"SELECT stage, rows_left FROM ({cleaning_sql.STAGE_COUNTS}) WHERE scope = 'human'"
    assert result.report["rows_left"] == dict(to_rows(run_sql(sample_dir, human_sql)))

    expected = output_df.select(output_df.columns[:3]).collect()
    build_dataset(tables, str(tmp_path), feature_mode="GRAPH_ONLY")
    assert_same_rows(spark.read.parquet(str(tmp_path)).collect(), expected)


def test_exceeding_max_indicators_raises(tables, tmp_path):
    with pytest.raises(ValueError, match="max_indicators"):
        build_dataset(tables, str(tmp_path), max_indicators=3)


def test_each_run_variant_matches_standalone_build(spark, awkward_dir, tmp_path):
    tables = read_source_tables(spark, awkward_dir)

    def compare(outcome):
        scope = outcome.variant.scope
        mode = outcome.variant.feature_mode
        path = str(tmp_path / outcome.variant.name)
        standalone_df = build_dataset(
            tables, path, scope.target, scope.organism_scope, mode
        ).rows
        assert not standalone_df.isEmpty()
        assert_same_table(outcome.rows.toArrow(), standalone_df.toArrow())

    outcomes = runs.build_variants(tables, str(tmp_path), RUN_TIME)
    run_concurrently(
        spark, {outcome.variant: partial(compare, outcome) for outcome in outcomes}
    )


@pytest.mark.parametrize(
    "choice",
    [
        {"target": "egfr"},
        {"organism_scope": "RAT"},
        {"feature_mode": ""},
        {"output_path": None},
    ],
)
def test_build_dataset_rejects_invalid_options(tables, tmp_path, choice):
    with pytest.raises(ValueError):
        build_dataset(tables, **{"output_path": str(tmp_path), **choice})


def test_run_folder_is_named_in_utc():
    local_time = datetime(2025, 4, 1, 1, 30, tzinfo=timezone(timedelta(hours=2)))
    assert run_folder(local_time) == "runs/2025-03-31/20250331T233000"


def test_failed_variants_are_retried_isolated_unpublished_and_resumed(
    spark, tables, tmp_path
):
    root, attempts = str(tmp_path), Counter()

    def flaky_sink(df, path):
        name = Path(path).stem
        attempts[name] += 1
        if name == "all_graph" or (name == "human_graph" and attempts[name] == 1):
            marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
            df.limit(5).write.mode("append").option(marker_option, False).parquet(path)
            raise OSError("the disk went away")
        return parquet_sink(df, path)

    with pytest.raises(runs.RunFailedError, match="all_graph"):
        runs.publish_run(tables, root, RUN_TIME, GRAPH_VARIANTS, sink=flaky_sink)
    assert attempts == dict(
        human_egfr_graph=1, all_egfr_graph=1, human_graph=2, all_graph=2
    )
    with pytest.raises(LookupError):
        resolve_dataset(spark, root, "dataset://all_graph")
    completed_mtimes = get_parquet_mtimes(
        resolve_dataset(spark, root, "dataset://human_graph")
    )

    resumed_df = runs.publish_run(tables, root, RUN_TIME, GRAPH_VARIANTS, resume=True)
    next_run_df = runs.publish_run(
        tables, root, RUN_TIME + timedelta(days=1), GRAPH_VARIANTS
    )
    assert completed_mtimes.items() <= get_parquet_mtimes(root).items()
    assert sorted(resumed_df.drop("path").collect()) == sorted(
        next_run_df.drop("path").collect()
    )
    latest_path = resolve_dataset(spark, root, "dataset://all_graph")
    assert latest_path == f"{root}/runs/2025-04-02/20250402T063000/all_graph.parquet"


def test_graph_only_variant_is_built_when_metadata_variant_fails(tables, tmp_path):
    def graph_only_sink(df, path):
        if "registry_id" in df.columns:
            raise OSError("the disk is full")
        return parquet_sink(df, path)

    with pytest.raises(runs.RunFailedError) as exc_info:
        runs.build_variants(
            tables, str(tmp_path), RUN_TIME, VARIANTS[:2], sink=graph_only_sink
        )
    failed, built = exc_info.value.outcomes
    assert (failed.action, built.action) == ("failed", "built")
    assert not built.rows.isEmpty()


def test_partial_republish_preserves_other_manifest_entries(tables, tmp_path):
    first = runs.publish_run(
        tables, str(tmp_path), RUN_TIME, GRAPH_VARIANTS[:2]
    ).collect()
    second = runs.publish_run(
        tables, str(tmp_path), RUN_TIME, GRAPH_VARIANTS[:1]
    ).collect()
    assert sorted(second) == sorted(first)


def test_failed_manifest_write_preserves_existing_entries(spark, tmp_path, monkeypatch):
    def failing_sink(df, path, **options):
        parquet_sink(df.filter(F.raise_error("stop").isNull()), path, **options)

    entries = [
        ManifestEntry(name, "ALL", "ALL", "GRAPH_ONLY", name, name, 1) for name in "ab"
    ]
    manifest = Manifest(spark, str(tmp_path))
    manifest.announce(entries)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        patch.setattr(run_folders, "parquet_sink", failing_sink)
        manifest.withdraw(["a"])
    (tmp_path / "manifest" / "00000002").mkdir(exist_ok=True)
    assert sorted(manifest.read()) == entries
    manifest.withdraw(["a"])
    assert manifest.read() == entries[1:]


def test_upgrade_partitions_by_dataset_and_reports_dropped_rows(
    spark, sample_dir, tmp_path
):
    upgraded_count = archive.upgrade_archived_datasets(
        spark, sample_dir, str(tmp_path)
    ).count()
    drop_report = spark.read.parquet(str(tmp_path / "dropped")).collect()
    partition_dirs = {path.name for path in (tmp_path / "datasets").glob("dataset=*")}
    assert partition_dirs == {f"dataset={row.dataset_name}" for row in drop_report}
    archived_count = run_sql(sample_dir, "FROM archived_datasets").num_rows
    assert (
        upgraded_count + sum(row.rows_dropped for row in drop_report) == archived_count
    )


def test_model_table_has_indicators_reports_and_no_temp_columns(
    spark, sample_dir, tmp_path
):
    datasets.dump_to_model_table(spark, sample_dir, str(tmp_path))
    columns = spark.read.parquet(str(tmp_path / "model_table")).columns
    assert "type_IC50" in columns
    assert not {"value_molar", "activity_id", "organism_group", "max_phase"} & set(
        columns
    )
    assert spark.read.parquet(str(tmp_path / "completeness_report")).count() == len(
        columns
    )
    assert {"stage_counts", "shape_summary", "label_summary"} < {
        p.name for p in tmp_path.iterdir()
    }


def test_merge_activity_revisions_is_idempotent(spark, awkward_dir, tmp_path):
    first = updates.merge_activity_revisions(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    second = updates.merge_activity_revisions(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert_same_rows(second, first)


def test_cli_builds_and_audits_dataset(spark, sample_dir, tmp_path, capsys):
    path = str(tmp_path / "egfr.parquet")
    cli.main(
        ["build", "--data-dir", sample_dir, "--output-path", path, "--target", "EGFR"]
    )
    cli.main(["audit", path])
    assert f"|{path}|ok    |" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "build --data-dir tables",
        "build --output-path out",
        "build --data-dir tables --output-path out --target BRAF",
        "run --data-dir tables --output-root out --resume",
        "query no_such_query --data-dir tables",
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
