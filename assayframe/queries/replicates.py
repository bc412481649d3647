"""Queries that reconcile replicate measurements and analyze replicate groups."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayframe.defaults import CURATED_COLUMNS, LABEL, REPLICATE_KEYS, SMILES
from assayframe.operators import profile, replicates
from assayframe.operators.cleaning import clean_measurements
from assayframe.operators.flatten import (
    activity_view_strict,
    flatten,
    mark_repeated_components,
)
from assayframe.operators.projection import empty_to_null
from assayframe.operators.scopes import SCOPES, Scope
from assayframe.queries import inputs
from assayframe.queries.inputs import ROW_ID
from assayframe.sources.scratch import materialize
from assayframe.sources.tables import read_source_tables, read_table


def replicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, mean, standard deviation and conflict flag per replicate group."""
    return replicates.replicate_stats(inputs.clean(spark, data_dir, for_grouping=True))


def reconcile_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated table, with one consensus row per non-conflicting replicate group."""
    return inputs.curated(spark, data_dir).select(*CURATED_COLUMNS)


def human_egfr_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consensus potency of each compound against human EGFR."""
    consensus_df = inputs.curated(spark, data_dir, [Scope("EGFR", "HUMAN")])
    return consensus_df.select(
        *REPLICATE_KEYS, "registry_id", SMILES, "row_count", LABEL
    )


def top_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scope's three highest-variance conflicting groups and total conflict count."""
    clean_df = inputs.clean(spark, data_dir, SCOPES, for_grouping=True)
    stats_df = replicates.replicate_stats(clean_df, [*REPLICATE_KEYS, "scope"])
    conflicts_df = materialize(stats_df.filter("is_conflict"), "conflicts")
    totals_df = conflicts_df.groupBy("scope").agg(F.count("*").alias("scope_conflicts"))
    metric_cols = "row_count", "mean_label", "sd_label", "scope_conflicts"
    return (
        replicates.top_conflicts(conflicts_df, by=["scope"])
        .join(totals_df, "scope")
        .select("scope", "conflict_rank", *REPLICATE_KEYS, *metric_cols)
    )


def conflict_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements in the top three conflicting groups for manual review."""
    clean_df = inputs.clean(spark, data_dir)
    projected_df = clean_df.select(
        *REPLICATE_KEYS, "activity_id", "standard_value", LABEL
    )
    return replicates.conflict_members(materialize(projected_df, "clean"))


def reconcile_by_smiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile replicates in the strict export by SMILES, since it has no InChIKey."""
    export_df = empty_to_null(activity_view_strict(read_source_tables(spark, data_dir)))
    consensus_df = replicates.reconcile_replicates(
        clean_measurements(export_df, descriptors=())
    )
    keys = replicates.resolve_replicate_keys(export_df)
    return consensus_df.select(
        *keys, "row_count", LABEL, "activity_id", "registry_id", "src_id"
    )


def reconcile_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each group's conflict flag without the fan-out from the target component join."""
    tables = mark_repeated_components(read_source_tables(spark, data_dir))
    clean_df = clean_measurements(flatten(tables, for_grouping=True))
    return replicates.check_conflicts_without_fanout(clean_df)


def mixed_replicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replicate groups that silently combine different targets or molecules."""
    return replicates.find_mixed_groups(inputs.clean(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check candidate key uniqueness in the source, the flat view and the curated table."""
    relations = {
        "compound_structures": (
            read_table(spark, data_dir, "compound_structures"),
            [["standard_inchi_key"], [SMILES]],
        ),
        "activity_view": (
            materialize(inputs.view(spark, data_dir).select(*ROW_ID), "view"),
            [["activity_id"], ROW_ID],
        ),
        "reconcile_replicates": (
            inputs.materialize_curated(spark, data_dir, *ROW_ID, "registry_id"),
            [["activity_id"], ROW_ID, ["registry_id"]],
        ),
    }
    reports = [
        profile.check_key_uniqueness(df, *keys).select(
            F.lit(name).alias("relation_name"), "*"
        )
        for name, (df, keys) in relations.items()
    ]
    return reduce(DataFrame.union, reports)
