"""Tests for physical plan scalability and data skew handling."""

import re
from functools import cached_property

import pytest
from pyspark.sql import functions as F

from assayframe.operators import graphs
from assayframe.operators.flatten import Dimensions, activity_view
from assayframe.operators.graphs import attach_graphs
from assayframe.operators.ordering import add_row_number
from assayframe.operators.partitioning import HotKeyDetector, lookup_join
from assayframe.operators.scopes import Scope
from assayframe.plans.runs import build_variants
from assayframe.queries import cleaning, datasets, inputs, replicates, replicates_sql
from assayframe.sources.parquet import parquet_sink
from assayframe.sources.tables import read_source_tables
from assayframe.streaming.files import append_to, read_stream
from tests.awkward import write_tables
from tests.compare import assert_same_rows, assert_same_table, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one key and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id") % 1000)
    return spark.range(120_000).select(
        F.col("id").alias("activity_id"), key.alias("key")
    )


def shuffles(plan):
    """Return the input columns and arguments of each Exchange and Sort in a formatted plan."""
    return re.findall(
        r"\) (?:Exchange|Sort)\nInput \[\d+\]: (.*)\nArguments: (.*)", plan
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_reduces_skew_and_matches_plain_join(spark, at_scale, facts, how):
    dim_df = spark.range(1800).select(
        (F.col("id") % 900).cast("int").alias("key"), "id"
    )
    actual = lookup_join(facts, dim_df, "key", how)
    expected = facts.join(dim_df, "key", how)
    assert (
        max_partition_fraction(expected) > 0.33 > 0.25 > max_partition_fraction(actual)
    )
    assert actual.exceptAll(expected).isEmpty() and expected.exceptAll(actual).isEmpty()


def test_attach_graphs_distributes_hot_structure_across_partitions(at_scale, facts):
    smiles = F.format_string("[%dC]", F.zeroifnull("key"))
    graphs_df = attach_graphs(facts.withColumn("canonical_smiles", smiles))
    assert (
        max_partition_fraction(graphs_df) < 0.25 and graphs_df.count() == facts.count()
    )


def test_single_group_is_ranked_across_partitions(at_scale, facts):
    df = add_row_number(
        facts.withColumn("group", F.lit("all")), "group", ["activity_id"], "rank"
    )
    assert max_partition_fraction(df) < 0.25
    assert df.filter("rank <> activity_id + 1").isEmpty()


def test_dimensions_are_broadcast_only_within_threshold(
    spark, sample_dir, configure, plan_of
):
    assert "SortMergeJoin" not in plan_of(inputs.view(spark, sample_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in plan_of(inputs.view(spark, sample_dir))


def test_graph_documents_are_parsed_once_and_never_broadcast(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        attach_graphs(inputs.read_structures(spark, sample_dir), spread_by=["molregno"])
    )
    assert "Broadcast" not in plan
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


def test_graph_documents_are_never_shuffled_or_sorted(
    spark, sample_dir, plan_of, tmp_path
):
    dfs = [
        attach_graphs(inputs.read_structures(spark, sample_dir), spread_by=["molregno"])
    ]

    def spy_sink(df, path):
        dfs.append(df)
        return parquet_sink(df, path)

    tables = read_source_tables(spark, sample_dir)
    outcomes = build_variants(
        tables, str(tmp_path), datasets.DEFAULT_RUN_TIME, sink=spy_sink
    )
    nodes = shuffles(
        "".join(map(plan_of, [*dfs, graphs.profile_graph_content(outcomes[0].rows)]))
    )
    assert nodes and not any("graph" in columns for columns, _ in nodes)


def test_group_by_structure_limits_bundle_size(facts, monkeypatch):
    monkeypatch.setattr(graphs, "_ROWS_PER_BUNDLE", 100)
    bundles = graphs.group_by_structure(
        facts.withColumn("canonical_smiles", F.lit("C"))
    )
    assert bundles.selectExpr("max(size(rows))", "sum(size(rows))").first() == (
        100,
        facts.count(),
    )


def test_measurements_need_one_hot_key_scan_and_two_shuffles(
    spark, sample_dir, at_scale, plan_of, monkeypatch
):
    scans = []
    original_func = HotKeyDetector._hot_buckets.func
    spy = cached_property(
        lambda self: scans.append(self._df.columns) or original_func(self)
    )
    spy.__set_name__(HotKeyDetector, "_hot_buckets")
    monkeypatch.setattr(HotKeyDetector, "_hot_buckets", spy)

    nodes = shuffles(plan_of(inputs.view(spark, sample_dir)))
    assert (
        sum(
            "activity_id" in columns and "ENSURE_REQ" in args for columns, args in nodes
        )
        == 2
    )
    assert sum("activity_id" in columns for columns in scans) == 1


def test_selective_scope_broadcasts_assays_and_prunes_dimensions(
    spark, larger_dir, configure, plan_of
):
    tables = read_source_tables(spark, larger_dir)
    scope = Scope("EGFR", "HUMAN")
    expected = activity_view(tables, scope).collect()
    configure("spark.sql.autoBroadcastJoinThreshold", 10_000)
    view_df = activity_view(tables, scope)
    plan = plan_of(view_df)
    assert not any(
        "activity_id" in cols and "assay_id" in args for cols, args in shuffles(plan)
    )
    assert plan.count("BroadcastHashJoin LeftSemi") == 3
    assert_same_rows(view_df.collect(), expected)


def test_streaming_join_distributes_hot_target_across_partitions(
    spark, at_scale, tmp_path
):
    molecules = [{"molregno": n} for n in range(500)]
    tables = {
        "activities": [
            {"activity_id": n, "assay_id": n % 900, "molregno": n % 500}
            for n in range(9000)
        ],
        "assays": [{"assay_id": n, "tid": n % 2 * n} for n in range(900)],
        "target_dictionary": [{"tid": n} for n in range(900)],
        "molecule_dictionary": molecules,
        "compound_structures": molecules,
    }
    data_dir = write_tables(tmp_path, tables)
    dimensions = Dimensions.of(read_source_tables(spark, data_dir)).stored()
    joined_df = dimensions.join(read_stream(spark, data_dir, "activities"))
    partition_ids_df = joined_df.select(F.spark_partition_id().alias("task"))
    output_df = append_to(partition_ids_df, f"{tmp_path}/out").catch_up()
    sizes = [row["count"] for row in output_df.groupBy("task").count().collect()]
    assert sum(sizes) == 9000 and max(sizes) < 9000 / 4


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(cleaning.clean_measurements(spark, sample_dir))
    filters, schema = (
        "".join(re.findall(f"{key}: .*", plan)) for key in ("Filters", "ReadSchema")
    )
    for predicate in (
        "In(standard_type",
        "EqualTo(standard_relation,=)",
        "In(assay_type",
    ):
        assert predicate in filters
    assert "activity_comment" not in schema and "canonical_smiles" not in schema


def test_reconciliation_uses_one_shuffle_and_no_python_udfs(spark, sample_dir, plan_of):
    plan = plan_of(replicates.reconcile_replicates(spark, sample_dir))
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert "partial_min_by" in plan and "Python" not in plan


def test_shuffled_and_salted_joins_match_reference_sql(
    spark, larger_dir, at_scale, plan_of
):
    result_df = replicates.reconcile_replicates(spark, larger_dir)
    assert "_salt" in plan_of(result_df)
    assert_same_table(
        result_df.toArrow(), run_sql(larger_dir, replicates_sql.RECONCILE_REPLICATES)
    )
