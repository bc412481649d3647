"""Streaming jobs that reuse the batch operators, so streaming and batch results match.

No job uses a watermark, so late measurements and revisions are never dropped. The static
dimension tables are joined to each other once, during job setup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.defaults import LABEL, REPLICATE_KEYS, SMILES
from assayframe.functions.quality import outcome
from assayframe.operators.cleaning import clean_measurements, with_labels
from assayframe.operators.flatten import Dimensions
from assayframe.operators.graphs import graph_json, parse_structures
from assayframe.operators.replicates import replicate_stats
from assayframe.operators.revisions import compute_daily_quality, get_latest_revisions
from assayframe.plans.refresh import ConsensusStore
from assayframe.sources.dump import parse_dump
from assayframe.sources.tables import SourceTables
from assayframe.streaming.files import StreamJob, append_to, for_each_batch, upsert_into

_CLEAN_COLUMNS = (
    "activity_id registry_id target_name organism standard_type value_molar label"
)
_NUM_DEDUP_SALTS = 32


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side aggregation, so a hot key would overload a single task.
    A first pass over salted keys reduces this skew. The salt does not affect the result.
    """
    salted_df = df.withColumn("_salt", F.floor(F.rand(seed=0) * _NUM_DEDUP_SALTS))
    return salted_df.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])


def clean_measurements_job(
    activities: DataFrame, tables: SourceTables, folder: str
) -> StreamJob:
    """Join incoming measurements to the dimension tables, clean them, and append the result."""
    clean_df = clean_measurements(Dimensions.of(tables).stored().join(activities))
    return append_to(clean_df.select(*_CLEAN_COLUMNS.split()), folder)


def replicate_stats_job(
    activities: DataFrame, tables: SourceTables, folder: str
) -> StreamJob:
    """Upsert statistics per replicate group. The state holds statistical moments, not raw rows."""
    clean_df = clean_measurements(Dimensions.of(tables).stored().join(activities))
    return upsert_into(replicate_stats(clean_df), folder, REPLICATE_KEYS)


def latest_revisions_job(revisions: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest revision of each measurement, including withdrawals."""
    return upsert_into(get_latest_revisions(revisions), folder, ["activity_id"])


def consensus_job(revisions: DataFrame, tables: SourceTables, folder: str) -> StreamJob:
    """Incrementally update the consensus of the source measurements as revisions arrive.

    Streaming aggregations do not support retractions, so each micro-batch recomputes the affected
    groups. The first call for a directory writes the initial snapshot.
    """
    store = ConsensusStore(
        tables, folder, columns=[*REPLICATE_KEYS, "row_count", LABEL]
    )
    store.initialize()
    return for_each_batch(revisions, folder, store.apply, store.table.read)


def daily_quality_job(revisions: DataFrame, folder: str) -> StreamJob:
    """Upsert daily counts of withdrawn, unconvertible and labelled revisions."""
    daily_counts_df = compute_daily_quality(
        deduplicate_stream(revisions, "revision_id")
    )
    return upsert_into(daily_counts_df, folder, ["revision_day"])


def structure_graphs_job(structures: DataFrame, folder: str) -> StreamJob:
    """Append the molecular graph of each distinct SMILES string when it first arrives."""
    distinct_smiles_df = deduplicate_stream(structures.select(SMILES).dropna(), SMILES)
    graphs_df = graph_json(parse_structures(distinct_smiles_df)).withColumn(
        "is_valid", F.isnotnull("atom_count")
    )
    columns = SMILES, "is_valid", "atom_count", "bond_count", "graph_data"
    return append_to(graphs_df.select(*columns), folder)


def dump_outcomes_job(records: DataFrame, folder: str) -> StreamJob:
    """Upsert running counts of raw CSV records by parsing and cleaning outcome."""
    outcome_col = (
        F.when(F.col("reason") == "header", "header")
        .when(F.isnotnull("reason"), "quarantined")
        .otherwise(outcome())
    )
    counts_df = (
        with_labels(parse_dump(records))
        .groupBy(outcome_col.alias("outcome"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("record_id").alias("first_record_id"),
        )
    )
    return upsert_into(counts_df, folder, ["outcome"])
