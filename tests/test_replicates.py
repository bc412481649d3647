"""Tests for replicate reconciliation."""

import pytest

from assayframe.operators import replicates
from assayframe.queries import inputs
from tests.compare import assert_same_rows

REPLICATE_GROUPS = {
    "single": [7.0],
    "close": [6.0, 6.4],
    "deviation of exactly one": [5.0, 6.0, 7.0],
    "conflict": [5.0, 6.5],
    "doubled conflict": [5.0, 5.0, 6.5, 6.5],
    None: [4.0],
    "Unknown": [5.0],
}


@pytest.fixture
def measurements(table):
    rows = [
        (key, int(x * 10), x, x in labels[:index])
        for key, labels in REPLICATE_GROUPS.items()
        for index, x in enumerate(labels)
    ]
    return table(
        "target_name string, activity_id bigint, label double, is_repeat boolean", *rows
    )


def test_groups_are_averaged_and_conflicts_removed(measurements):
    consensus_df = replicates.reconcile_replicates(measurements).select(
        "target_name", "label"
    )
    assert dict(consensus_df.collect()) == pytest.approx(
        {
            "single": 7.0,
            "close": 6.2,
            "deviation of exactly one": 6.0,
            "doubled conflict": 5.75,
            "Unknown": 4.5,
        }
    )


def test_deduplication_detects_conflict_masked_by_fanout(measurements):
    check_df = replicates.check_conflicts_without_fanout(measurements, ["target_name"])
    diff_df = check_df.filter("verdict_changed").select(
        "target_name", "row_count", "activity_count"
    )
    assert diff_df.collect() == [("doubled conflict", 4, 2)]


def test_join_consensus_matches_single_pass_reconciliation(measurements):
    keys = ["target_name"]
    grouped = replicates.fill_null_keys(measurements, keys).groupBy(keys)
    ids_df = grouped.agg(replicates.first_non_null("activity_id"))
    actual = replicates.join_consensus(
        ids_df, replicates.replicate_stats(measurements, keys), keys
    )
    expected = replicates.reconcile_replicates(measurements).select(actual.columns)
    assert_same_rows(actual.collect(), expected.collect())


def test_first_non_null_value_is_selected_per_column(table):
    df = table(
        "target_name string, activity_id bigint, label double, a string, b string, c string",
        ("t", 3, 6.0, "late", "late", None),
        ("t", 1, 6.0, None, "", None),
        ("t", 2, 6.0, "second", "second", None),
    )
    merged_df = replicates.reconcile_replicates(df).select("activity_id", "a", "b", "c")
    assert merged_df.collect() == [(1, "second", "", None)]


def test_grouping_keys_are_inferred_from_schema(table):
    df = table("organism string, tid bigint, canonical_smiles string")
    assert replicates.resolve_replicate_keys(df) == [
        "canonical_smiles",
        "tid",
        "organism",
    ]


def test_result_does_not_depend_on_row_order(spark, awkward_dir):
    clean_df = inputs.clean(spark, awkward_dir).drop("component_id")
    shuffled_df = clean_df.repartition(7, "label").sortWithinPartitions(
        clean_df.activity_id.desc()
    )
    assert_same_rows(
        replicates.reconcile_replicates(shuffled_df).collect(),
        replicates.reconcile_replicates(clean_df).collect(),
    )
