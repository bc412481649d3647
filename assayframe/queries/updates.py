"""Queries that incrementally update stored tables from a revision log or a stream.

A streaming query processes all available files and returns its output table. When called again
with the same `output`, it resumes and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from assayframe.plans.refresh import ActivityStore, ConsensusStore
from assayframe.sources.scratch import scratch_path
from assayframe.sources.tables import read_source_tables, read_table
from assayframe.streaming import jobs
from assayframe.streaming.files import read_stream


def merge_activity_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new, corrected and withdrawn measurements into a stored copy of `activities`."""
    store = ActivityStore(spark, output or scratch_path(spark, "activities"))
    store.initialize(read_source_tables(spark, data_dir).activities)
    store.merge(read_table(spark, data_dir, "activity_revisions"))
    return store.read()


def refresh_consensus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply revisions to a stored curated table and return the labels that changed."""
    output_dir = output or scratch_path(spark, "consensus")
    store = ConsensusStore(read_source_tables(spark, data_dir), output_dir)
    store.initialize()
    previous_version = store.table.version()
    store.apply(read_table(spark, data_dir, "activity_revisions"))
    return store.changes_since(previous_version)


def stream_clean_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming measurements and append them to a stored table."""
    stream = read_stream(spark, data_dir, "activities")
    tables = read_source_tables(spark, data_dir)
    return jobs.clean_measurements_job(
        stream, tables, _resolve_output_dir(spark, output)
    ).catch_up()


def stream_replicate_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update replicate means, standard deviations and conflict flags as measurements arrive."""
    stream = read_stream(spark, data_dir, "activities")
    tables = read_source_tables(spark, data_dir)
    return jobs.replicate_stats_job(
        stream, tables, _resolve_output_dir(spark, output)
    ).catch_up()


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest revision of each measurement, handling late and duplicate rows."""
    revision_cols = (
        "activity_id",
        "revision_id",
        "revised_at",
        "withdrawn",
        "assay_id",
        "molregno",
    )
    measurement_cols = (
        "standard_type",
        "standard_value",
        "standard_units",
        "potency_value",
    )
    stream = read_stream(spark, data_dir, "activity_revisions").select(
        *revision_cols, *measurement_cols
    )
    return jobs.latest_revisions_job(
        stream, _resolve_output_dir(spark, output)
    ).catch_up()


def stream_consensus_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the consensus labels as measurements are added, corrected and withdrawn."""
    stream = read_stream(spark, data_dir, "activity_revisions")
    job = jobs.consensus_job(
        stream, read_source_tables(spark, data_dir), _resolve_output_dir(spark, output)
    )
    return job.catch_up()


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily counts of incoming revisions that are withdrawals or lack a usable value."""
    stream = read_stream(spark, data_dir, "activity_revisions")
    return jobs.daily_quality_job(stream, _resolve_output_dir(spark, output)).catch_up()


def stream_structure_graphs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate newly registered structures and add their graphs to a stored table."""
    stream = read_stream(spark, data_dir, "compound_structures")
    return jobs.structure_graphs_job(
        stream, _resolve_output_dir(spark, output)
    ).catch_up()


def stream_dump_stage_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate incoming raw CSV records and count them by validation outcome."""
    stream = read_stream(spark, data_dir, "dump_records")
    return jobs.dump_outcomes_job(stream, _resolve_output_dir(spark, output)).catch_up()


def _resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or scratch_path(spark, "stream")
