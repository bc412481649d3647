"""Tests for inspecting externally produced datasets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayframe.plans import audit, inspection
from assayframe.plans.inspection import StoredDatasets
from tests.compare import assert_same_rows

NAN, INF = float("nan"), float("inf")
OLD = "a/human_meta.parquet"
NEW = "b/human_meta.parquet"
FILES = {
    f"{OLD}/0": {
        "input_smiles": ["C" * 300],
        "target_pIC50": [5.0],
        "meta_organism": ["Mus"],
    },
    f"{OLD}/1": {
        "input_smiles": ["C1CC", None, "CCO"],
        "target_pIC50": [NAN, INF, 7.0],
        "meta_organism": ["Homo sapiens", None, "Mus"],
    },
    f"{NEW}/0": {
        "org_Homo sapiens": [1, 0, 0, 1],
        "org_homo sapiens_": [0, 1, 0, 0],
        "org_B. sp.": [0, 0, 0, 0],
        "org_Other": [False, False, True, False],
    },
    "notes/0": {"note": ["x"]},
    "damaged/0": {"note": ["x"]},
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("stored")
    for name, columns in FILES.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), root_dir / f"{name}.parquet")
    # Make the dataset's last file corrupt, since schema inference does not read it.
    (root_dir / "damaged" / "9.parquet").write_bytes(b"not a Parquet file")
    (root_dir / "hollow").mkdir()
    return str(root_dir)


@pytest.fixture(scope="module")
def reports(spark, root):
    datasets = StoredDatasets(
        spark, [OLD, NEW, "notes", "damaged", "hollow", "absent"], root
    )
    return datasets.write_reports(f"{root}/reports")


def test_summary_handles_any_schema_and_flags_bad_paths(reports):
    assert sorted(reports["summary"].collect()) == [
        (OLD, "ok", 4, 3, 3, "input_smiles", "target_pIC50", 2, 5.0, 6.0, 7.0),
        ("absent", "missing", *[None] * 9),
        (NEW, "ok", 4, 4, 0, *[None] * 6),
        ("damaged", "unreadable", *[None] * 9),
        ("hollow", "unreadable", *[None] * 9),
        ("notes", "ok", 1, 1, 0, *[None] * 6),
    ]


def test_datasets_with_same_name_are_profiled_separately(reports):
    medians = (
        reports["column_statistics"].select("path", "column_name", "median").collect()
    )
    assert {(OLD, "target_pIC50", 6.0), (NEW, "org_B. sp.", 0.0)} < set(medians)
    assert (
        reports["label_histograms"].count() == 30
        and reports["label_densities"].count() == 200
    )
    types_df = reports["column_types"].filter(F.col("path") == NEW)
    assert dict(types_df["data_type", "columns_of_type"].collect()) == {
        "bigint": 3,
        "boolean": 1,
    }


def test_column_report_previews_first_values_in_file_order(reports):
    columns_df = reports["columns"].filter(F.col("path") == OLD).drop("path", "status")
    assert columns_df.orderBy("column_number").collect() == [
        ("input_smiles", 1, "string", 4, 1, ["C" * 200, "C1CC", None], []),
        ("target_pIC50", 2, "double", 4, 1, [], [5.0, None, None]),
        ("meta_organism", 3, "string", 4, 1, ["Mus", "Homo sapiens", None], []),
    ]


def test_detects_organism_columns_by_name_and_reports_unchecked_if_absent(reports):
    expected = [
        (OLD, "Homo sapiens", 1, "human"),
        (OLD, "Mus", 2, "foreign"),
        (OLD, None, 1, "unknown"),
        (NEW, "Homo sapiens", 2, "human"),
        (NEW, "homo sapiens", 1, "foreign"),
        (NEW, "Other", 1, "unknown"),
        ("notes", None, 0, "unchecked"),
        ("damaged", None, 0, "unreadable"),
        ("hollow", None, 0, "unreadable"),
        ("absent", None, 0, "missing"),
    ]
    assert_same_rows(reports["organisms"].collect(), expected)


@pytest.mark.parametrize("broken", ["parquet_scan", "bond_arrays"])
def test_job_failure_propagates_instead_of_marking_dataset_unreadable(
    spark, root, monkeypatch, broken
):
    error_expr = F.raise_error("no worker").cast("int")
    stubs = {
        "parquet_scan": spark.range(1).select(error_expr),
        "bond_arrays": error_expr,
    }
    monkeypatch.setattr(inspection, broken, lambda *_: stubs[broken])
    with pytest.raises(Exception, match="no worker"):
        StoredDatasets(spark, [OLD], root).summary()


def test_preaggregates_structures_without_shuffle_and_counts_all_rows(
    spark, table, configure, tmp_path
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    smiles_list = ["CCO", "CCO", "C1CC", "C1CC", None, None, "CCO"]
    labels = [4.0, 6.0, None, 9.0, None, None, 5.0]
    df = table("smiles string, label double", *zip(smiles_list, labels)).coalesce(1)
    plan = (
        audit.preaggregate_by_structure(df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan
    df.write.parquet(f"{tmp_path}/one")
    summary_df = StoredDatasets(spark, ["one"], str(tmp_path)).summary()
    assert summary_df.collect() == [
        ("one", "ok", 7, 2, 5, "smiles", "label", 4, 4, 6, 9)
    ]
