"""Tests that large jobs limit storage size, shuffle volume, parsing and per-task memory."""

import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assayframe.functions import bonds
from assayframe.operators import graphs, partitioning
from assayframe.operators.chemistry import checked_documents
from assayframe.operators.flatten import flatten, join_assays
from assayframe.operators.replicates import first_non_null, replicate_stats
from assayframe.plans.audit import summarize_datasets
from assayframe.plans.dataset import build_dataset
from assayframe.plans.refresh import ConsensusStore
from assayframe.queries import (
    datasets,
    inputs,
    replicates,
    replicates_sql,
)
from assayframe.queries.graphs import chemically_checked_graphs
from assayframe.sources.parquet import dataset_sink
from assayframe.sources.tables import read_source_tables
from tests.awkward import write_tables
from tests.compare import assert_same_rows, assert_same_table, run_sql


def get_compression_codecs(directory):
    footers = [
        pq.read_metadata(path) for path in Path(directory).rglob("part-*.parquet")
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_planned_shuffles(df):
    """Return the input columns and partition count of each planned shuffle."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*, (\d+)\), [A-Z]", plan
    )
    return [
        (set(re.findall(r"(\w+)#", columns)), int(num_partitions))
        for columns, num_partitions in exchanges
    ]


def aggregates_without_shuffle(df):
    """Check whether replicates are grouped by molecule without a shuffle after the join."""
    key_pattern, plan = r"standard_inchi_key[\w#, ]*molregno", get_physical_plan(df)
    return re.search(rf"=\[{key_pattern}", plan) and not re.search(
        rf"hashpartitioning\({key_pattern}", plan
    )


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a module's function and records its input DataFrames."""

    def install_spy(module, name):
        captured_dfs, original = [], getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, *args, **kwargs: captured_dfs.append(df)
            or original(df, *args, **kwargs),
        )
        return captured_dfs

    return install_spy


@pytest.fixture(scope="module")
def measured(spark, tmp_path_factory):
    """Build skewed source tables in which molecule 0 has half of the measurements.

    Molecules 1 to 5 have duplicate, null or placeholder InChIKeys.
    """
    inchi_keys = {1: "A", 2: "A", 3: None, 4: None, 5: "Unknown"}
    tables = {
        "activities": [
            {"activity_id": n, "assay_id": n % 3, "molregno": n % 2 * (n % 101)}
            for n in range(3000)
        ],
        "assays": [{"assay_id": n, "tid": n} for n in range(3)],
        "target_dictionary": [{"tid": n, "pref_name": f"T{n % 2}"} for n in range(3)],
        "molecule_dictionary": [{"molregno": n} for n in range(101)],
        "compound_structures": [
            {"molregno": n, "standard_inchi_key": inchi_keys.get(n, f"K{n}")}
            for n in [*range(101), 9]
        ],
    }
    return read_source_tables(
        spark, write_tables(tmp_path_factory.mktemp("measured"), tables)
    )


@pytest.fixture
def many_tasks(spark, measured, at_scale, monkeypatch):
    """Lower the bytes per task to far exceed the session's partition count; return the new count."""
    default_partitions = partitioning.get_shuffle_partitions(measured.activities)
    num_partitions = 5 * max(default_partitions, spark.sparkContext.defaultParallelism)
    bytes_per_task = partitioning.input_bytes(measured.activities) // num_partitions
    monkeypatch.setattr(partitioning, "_TASK_INPUT_BYTES", bytes_per_task)
    return num_partitions


@pytest.mark.parametrize("kept", ["true", "molregno > 0"])
def test_molecule_tables_are_shuffled_once(measured, many_tasks, configure, kept):
    measured = replace(measured, activities=measured.activities.filter(kept))
    flat_df = flatten(measured)
    for name in "canonical_smiles", "alogp", "registry_id":
        [num_partitions] = [
            num_partitions
            for columns, num_partitions in get_planned_shuffles(flat_df)
            if name in columns
        ]
        assert num_partitions >= many_tasks
    rows = flat_df.collect()
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert_same_rows(rows, flatten(measured).select(flat_df.columns).collect())


@pytest.mark.parametrize("for_grouping", [False, True])
@pytest.mark.parametrize("kept", ["true", "molregno > 0"])
def test_molecule_tables_are_not_broadcast_when_total_size_exceeds_threshold(
    measured, many_tasks, configure, kept, for_grouping
):
    measured = replace(measured, activities=measured.activities.filter(kept))
    molecule_dfs = (
        measured.compound_structures,
        measured.compound_properties,
        measured.molecule_dictionary,
    )
    columns = "activity_id", "standard_inchi_key", "alogp"
    configure(
        "spark.sql.autoBroadcastJoinThreshold",
        sum(map(partitioning.input_bytes, molecule_dfs)) - 1,
    )
    flat_df = flatten(measured, for_grouping=for_grouping).select(*columns)
    rows = flat_df.collect()
    assert "BroadcastHashJoin [molregno" not in get_physical_plan(flat_df)
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert_same_rows(rows, flatten(measured).select(*columns).collect())


def test_molecule_join_partitions_scale_with_molecule_table_size(
    measured, many_tasks, table
):
    single_activity_df = table(
        measured.activities.schema.toDDL(), measured.activities.first()
    )
    flat_df = flatten(
        replace(measured, activities=single_activity_df), for_grouping=True
    )
    molecule_dfs = (
        measured.compound_structures,
        measured.compound_properties,
        measured.molecule_dictionary,
    )
    [num_partitions] = [
        num_partitions
        for columns, num_partitions in get_planned_shuffles(flat_df)
        if "registry_id" in columns
    ]
    assert num_partitions >= partitioning.estimate_num_partitions(*molecule_dfs)


def test_oversized_molecule_partitions_use_spillable_join(
    measured, many_tasks, monkeypatch
):
    monkeypatch.setattr(partitioning, "_MAX_TASKS", 1)
    assert "ShuffledHashJoin" not in get_physical_plan(
        flatten(measured, for_grouping=True)
    )


def test_assay_join_partitions_scale_with_input_size(measured, many_tasks):
    joined_df = join_assays(measured.activities, measured.assays)
    assert joined_df.rdd.getNumPartitions() >= many_tasks // 3
    expected_df = measured.activities.join(measured.assays, "assay_id")
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_colocated_replicates_are_not_reshuffled(measured, at_scale):
    def compute_stats(flat_df):
        labelled_df = flat_df.withColumn("label", flat_df.activity_id / 1000)
        return replicate_stats(labelled_df, aggregates=[first_non_null("molregno")])

    flagged_df = flatten(measured, for_grouping=True)
    assert {row.molregno for row in flagged_df.filter("NOT _together").collect()} == {
        *range(6),
        9,
    }
    assert (
        get_physical_plan(compute_stats(flagged_df)).count(
            "Exchange hashpartitioning(standard_inchi_key"
        )
        == 1
    )
    assert_same_rows(
        compute_stats(flagged_df).collect(), compute_stats(flatten(measured)).collect()
    )


def test_conflict_detection_reuses_join_partitioning(
    spark, awkward_dir, at_scale, watch
):
    materialized_dfs = watch(replicates, "materialize")
    conflicts_df = replicates.top_conflicts(spark, awkward_dir)
    assert aggregates_without_shuffle(*materialized_dfs)
    assert_same_table(
        conflicts_df.toArrow(), run_sql(awkward_dir, replicates_sql.TOP_CONFLICTS)
    )


@pytest.mark.parametrize("name", ["replicate_stats", "reconcile_without_fanout"])
def test_replicate_aggregation_reuses_join_partitioning(
    spark, awkward_dir, at_scale, name
):
    groups_df = getattr(replicates, name)(spark, awkward_dir)
    assert aggregates_without_shuffle(groups_df)
    assert_same_table(
        groups_df.toArrow(), run_sql(awkward_dir, getattr(replicates_sql, name.upper()))
    )


def test_variant_build_writes_zstd_and_summary_avoids_shuffling_graphs(
    spark, sample_dir, tmp_path
):
    summary_df = datasets.build_all_variants(spark, sample_dir, str(tmp_path))
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
    assert not re.search(r"Exchange .*graph_data", get_physical_plan(summary_df))


def test_dataset_sink_compresses_documents_better_than_default_zstd(table, tmp_path):
    fragments = [
        "C",
        "N",
        "O",
        "C(=O)",
        "c1ccc(cc1)",
        "C1CCN(CC1)",
        "C(Cl)",
        "c1ncc(s1)",
    ]
    smiles_list = sorted(
        map("".join, np.random.default_rng(1).choice(fragments, (500, 8)).tolist())
    )
    df = graphs.written_documents(
        table("canonical_smiles string", *zip(smiles_list))
    ).coalesce(1)
    stored_df = dataset_sink(df, f"{tmp_path}/ours")
    stored_df.write.parquet(f"{tmp_path}/default", compression="zstd")
    sizes = {
        path.parent.name: path.stat().st_size for path in tmp_path.glob("*/part-*")
    }
    assert sizes["ours"] < 0.9 * sizes["default"]
    assert stored_df.collect() == df.collect()


def test_summary_groups_structures_without_aggregate_functions(spark, table):
    schema = "canonical_smiles string, target double, graph_data string"
    df = table(
        schema,
        *[("C", label, '{"atoms":[{"idx":0,"symbol":"C"}]}') for label in (5, 7)],
    )
    summary_df = summarize_datasets(spark, {"one": df})
    structure_aggregates = re.findall(
        r"keys=\[[^]]*smiles[^]]*\], functions=\[(.*?)\]", get_physical_plan(summary_df)
    )
    assert set(structure_aggregates) == {""}
    assert summary_df.collect() == [("one", 2, 3, "", 1, 2, 5, 6, 7)]


def test_computes_graph_totals_without_parsing_json(table):
    smiles_strings = "O=CC1=CC=C[NH]1", "[NH4+].[H]O[H]", "[Re]" + "([H])" * 10, "C(C"
    documents_df = checked_documents(
        table("n int, canonical_smiles string", *enumerate(smiles_strings))
    )
    totals_df = graphs.compute_graph_totals(
        documents_df.select("n", "graph_data").localCheckpoint()
    )
    assert "from_json" not in get_physical_plan(totals_df)
    expected = [(0, 7, 5, 1, 1), (1, 2, 0, 6, 0), (2, 1, 0, 10, 0), (3, *[None] * 4)]
    assert sorted(totals_df.collect()) == expected


@pytest.mark.parametrize("kept", ["true", "molregno > 0"])
def test_fanout_join_partitions_scale_with_input_size(
    spark, measured, configure, monkeypatch, kept
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 4 * spark.sparkContext.defaultParallelism)
    measured = replace(measured, activities=measured.activities.filter(kept))
    expected = flatten(measured).collect()
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    bytes_per_task = partitioning.input_bytes(measured.activities) // num_partitions
    monkeypatch.setattr(partitioning, "_TASK_INPUT_BYTES", bytes_per_task)
    flat_df = flatten(measured)
    assert flat_df.rdd.getNumPartitions() >= num_partitions
    assert_same_rows(flat_df.collect(), expected)
    assert (
        partitioning.estimate_num_partitions(
            spark.sparkContext.emptyRDD().toDF("n int")
        )
        == 0
    )


def test_chemical_validation_uses_two_arrow_evals_and_is_independent_of_chunk_size(
    table, monkeypatch
):
    smiles_list = [
        "c1ccc2[nH]ccc2c1",
        None,
        "C1CC",
        "C",
        "c1cccc1",
        "c1ccccccc1-c1ccccc1",
        "",
    ] * 3
    structures_df = table(
        "n int, canonical_smiles string", *enumerate(smiles_list)
    ).coalesce(1)
    baseline_df = checked_documents(structures_df)
    assert get_physical_plan(baseline_df).count("ArrowEvalPython") == 2
    expected = baseline_df.collect()
    monkeypatch.setattr(bonds, "_ROWS_AT_ONCE", 2)
    assert checked_documents(structures_df).collect() == expected


def test_lists_bonds_by_atom_for_entire_batch():
    bonds_by_atom = bonds.find_bonds_by_atom(
        pa.array(["C1CC", "O=CC#N.N", None, "cc"])
    ).flatten()[3]
    atoms = [
        row and [tuple(atom.values()) for atom in row]
        for row in bonds_by_atom.to_pylist()
    ]
    expected_chain = [
        ([0], 1, 0, 0),
        ([0, 1], 1, 0, 0),
        ([1, 2], 0, 1, 0),
        ([2], 0, 1, 0),
        ([], 0, 0, 0),
    ]
    assert atoms == [None, expected_chain, None, [([0], 0, 0, 1)] * 2]


def test_dataset_uses_zstd_and_is_identical_without_broadcast_joins(
    spark, awkward_dir, configure, tmp_path
):
    tables = read_source_tables(spark, awkward_dir)
    build_args = ("ALL", "ALL", "GRAPH_ONLY")
    expected = build_dataset(tables, f"{tmp_path}/broadcast", *build_args)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    actual = build_dataset(tables, f"{tmp_path}/in-place", *build_args)
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
    assert actual.report["rows_left"] == expected.report["rows_left"]
    assert_same_rows(actual.rows.collect(), expected.rows.collect())


def test_large_structure_table_is_hash_partitioned_for_validation(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(partitioning, "_SMALLEST_SPLIT_BYTES", 1)
    assert "hashpartitioning(molregno" in get_physical_plan(
        chemically_checked_graphs(spark, sample_dir)
    )


def test_consensus_store_uses_zstd_and_matches_reference_sql(
    spark, awkward_dir, at_scale, tmp_path
):
    store = ConsensusStore(read_source_tables(spark, awkward_dir), str(tmp_path))
    store.initialize()
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
    expected = run_sql(awkward_dir, replicates_sql.RECONCILE_REPLICATES)
    assert_same_table(store.table.read().toArrow(), expected)


def test_duplicate_documents_are_parsed_once_and_counted_per_row(table):
    structures_df = table(
        "canonical_smiles string", *zip(["CCO", "CCO", None, "C", "CCO"])
    ).coalesce(1)
    profile_df = graphs.profile_graph_content(graphs.written_documents(structures_df))
    assert re.search(r"from_json.*MapInArrow", get_physical_plan(profile_df), re.DOTALL)
    symbols = profile_df.filter("feature = 'symbol'").drop("feature").collect()
    assert sorted(symbols) == [("C", 7, 4), ("O", 3, 3)]
