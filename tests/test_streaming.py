"""Check that streams and refreshes match batch results regardless of micro-batches and restarts."""

import random
from functools import partial
from pathlib import Path

import pytest

from assayframe.plans.refresh import ConsensusStore
from assayframe.queries import updates, updates_sql
from assayframe.session import run_concurrently
from assayframe.sources.scratch import checkpoint_root
from assayframe.sources.tables import read_source_tables, read_table
from assayframe.streaming.files import read_stream
from assayframe.streaming.jobs import (
    clean_measurements_job,
    consensus_job,
    replicate_stats_job,
)
from tests.awkward import write_table, write_tables
from tests.compare import assert_same_rows, assert_same_table, run_sql

STREAMED_TABLES = {
    "stream_consensus_refresh": "activity_revisions",
    "stream_clean_measurements": "activities",
    "stream_replicate_stats": "activities",
    "stream_latest_revisions": "activity_revisions",
    "stream_daily_quality": "activity_revisions",
    "stream_structure_graphs": "compound_structures",
    "stream_dump_stage_counts": "dump_records",
}


@pytest.fixture(scope="module")
def interrupted(spark, awkward_tables, tmp_path_factory):
    """Return each stream's result for three files of shuffled rows, restarting after each file."""

    def run(name, data_dir):
        query = getattr(updates, name)
        source = STREAMED_TABLES[name]
        for table, rows in awkward_tables.items():
            if table != source:
                write_table(data_dir / f"{table}.parquet", table, rows)
        rows = random.Random(2).sample(
            awkward_tables[source], len(awkward_tables[source])
        )
        for part in range(3):
            write_table(
                data_dir / f"{source}.parquet" / f"{part}.parquet",
                source,
                rows[part::3],
            )
            result_df = query(spark, str(data_dir), str(data_dir / "out"))
            if part == 1:
                # Simulate a crash between writing a micro-batch and committing it to force a replay.
                for commit_file in list(
                    (data_dir / "out" / "checkpoint" / "commits").glob("*1*")
                ):
                    commit_file.unlink()
        return result_df.toArrow()

    runs = {
        name: partial(run, name, tmp_path_factory.mktemp("stream"))
        for name in STREAMED_TABLES
    }
    return run_concurrently(spark, runs)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_order_batching_and_restarts(
    interrupted, awkward_dir, name
):
    assert_same_table(
        interrupted[name], run_sql(awkward_dir, getattr(updates_sql, name.upper()))
    )


@pytest.mark.parametrize(
    ("make_job", "sql", "shuffles"),
    [
        (clean_measurements_job, updates_sql.STREAM_CLEAN_MEASUREMENTS, 2),
        (replicate_stats_job, updates_sql.STREAM_REPLICATE_STATS, 3),
    ],
    ids=["cleaning", "statistics"],
)
def test_micro_batch_does_not_shuffle_static_tables(
    spark, at_scale, awkward_tables, awkward_dir, tmp_path, make_job, sql, shuffles
):
    rows = awkward_tables["activities"]
    table = "activities"
    for part in range(2):
        write_table(
            tmp_path / f"{table}.parquet" / f"{part}.parquet", table, rows[part::2]
        )
    stream_df = read_stream(spark, str(tmp_path), table, batch_bytes=1)
    job = make_job(
        stream_df, read_source_tables(spark, awkward_dir), str(tmp_path / "out")
    )
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()

    plan = query._jsq.explainInternal(False).split("== Initial Plan ==")[0]
    assert plan.count("SelectedBucketsCount") == 2
    assert plan.count("Exchange") == shuffles
    assert not spark.catalog.listTables(pattern="scratch_*")
    assert_same_table(job.read().toArrow(), run_sql(awkward_dir, sql))


def test_refresh_after_multiple_merges_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    tables = read_source_tables(spark, awkward_dir)
    revisions_df = read_table(spark, awkward_dir, "activity_revisions")
    store = ConsensusStore(tables, str(tmp_path / "refreshed"))
    store.initialize()
    store.activities.merge(revisions_df.filter("revision_id >= 250"))
    store.activities.merge(revisions_df.filter("revision_id < 250"))
    store.refresh()

    rebuilt_store = ConsensusStore(tables, str(tmp_path / "rebuilt"))
    rebuilt_store.activities.initialize(store.activities.read())
    rebuilt_store.refresh()
    assert_same_rows(store.table.read().collect(), rebuilt_store.table.read().collect())
    assert updates.refresh_consensus(
        spark, awkward_dir, str(tmp_path / "refreshed")
    ).isEmpty()


def test_long_running_stream_cleans_up_scratch_and_never_rereads_source_tables(
    spark, awkward_tables, awkward_dir, tmp_path
):
    revisions = awkward_tables["activity_revisions"]
    table = "activity_revisions"
    for part in range(5):
        write_table(
            tmp_path / f"{table}.parquet" / f"{part}.parquet", table, revisions[part::5]
        )
    tables = read_source_tables(
        spark, write_tables(tmp_path / "sources", awkward_tables)
    )
    stream_df = read_stream(spark, str(tmp_path), table, batch_bytes=1)
    job = consensus_job(stream_df, tables, str(tmp_path / "out"))
    write_tables(tmp_path / "sources", {})

    scratch_dir = Path(checkpoint_root(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    result = job.catch_up().toArrow()
    assert set(scratch_dir.iterdir()) <= paths_before
    assert len(list(tmp_path.glob("out/checkpoint/commits/[0-9]"))) == 5
    assert_same_table(
        result, run_sql(awkward_dir, updates_sql.STREAM_CONSENSUS_REFRESH)
    )
