"""Tests for CSV and JDBC sources, scratch storage and keyed tables."""

import csv
import random
import re
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from assayframe.sources.dump import HEADER, load_dump
from assayframe.sources.keyed_table import KeyedTable
from assayframe.sources.scratch import checkpoint_root, materialize


def test_malformed_records_are_quarantined_with_reason(spark, table, tmp_path):
    # Synthetic records; all but the first and the header are deliberately malformed.
    padding = "," * 24
    cases = {
        ' 7 ,http://x,"a,""b""\n"' + padding: None,
        HEADER: None,
        None: "null_record",
        '7,1,a"b' + padding: "bad_quoting",
        '7,1,"a" ' + padding: "bad_quoting",
        "7,1,a\nb" + padding: "bad_quoting",
        "": "wrong_field_count",
        "7,1,a," + padding: "wrong_field_count",
        "7.0,1,a" + padding: "no_activity_id",
    }
    raw_df = table("record_id bigint, csv_text string", *enumerate(cases))
    loaded_df = load_dump(raw_df, str(tmp_path))
    assert [row[:5] for row in loaded_df.collect()] == [(0, 7, None, 'a,"b"\n', None)]
    invalid_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "csv_text", "reason"
    )
    assert dict(invalid_df.collect()) == {
        text: reason for text, reason in cases.items() if reason
    }


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an empty in-memory Derby database."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(checkpoint_root(spark).removeprefix("file:") in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def keyed(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"])
    keyed_table.commit(spark.range(5000).withColumn("value", F.xxhash64("id")))
    return keyed_table


def test_keyed_table_matches_dict_across_upserts_deletes_and_snapshots(table, keyed):
    rng = random.Random(5)
    versions = [dict(keyed.read().collect())]
    for batch_size in 40, 40, 0, 4000, 40:
        keys = rng.sample(range(4950 - batch_size, 5050), batch_size)
        changes = [(key, rng.getrandbits(60), rng.random() < 0.3) for key in keys]
        keyed.commit(table("id bigint, value bigint, _deleted boolean", *changes))
        merged = {
            **versions[-1],
            **{k: None if deleted else v for k, v, deleted in changes},
        }
        versions.append(
            {key: value for key, value in merged.items() if value is not None}
        )

    assert len(list(Path(keyed.path).glob("snapshot-*"))) == 2
    assert [dict(keyed.read(version).collect()) for version in range(6)] == versions


def test_failed_commit_preserves_previous_version(spark, keyed):
    value = F.when(F.col("id") < 7, 0).otherwise(F.raise_error("stop"))
    with pytest.raises(Exception, match="stop"):
        keyed.commit(spark.range(8).withColumn("value", value))
    assert keyed.version() == 0 and keyed.read().filter("value = 0").isEmpty()
    assert keyed.commit(spark.range(1).withColumn("value", F.col("id"))) == 1
