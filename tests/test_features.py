"""Tests for feature correlation, pruning, scaling and encoding."""

import pytest
from pyspark.sql import functions as F

from assayframe.operators import encoding
from assayframe.operators.correlation import (
    choose_redundant_columns,
    correlation_matrix,
)
from assayframe.operators.features import FeatureModel, fit_features
from assayframe.operators.scaling import impute_numeric, standardize
from assayframe.queries import inputs
from assayframe.sources.parquet import parquet_sink
from assayframe.sources.scratch import materialize


@pytest.fixture(scope="module")
def curated(spark, awkward_dir):
    return materialize(inputs.curated(spark, awkward_dir), "curated")


@pytest.fixture(scope="module")
def model(curated):
    return fit_features(curated)


def test_correlation_uses_pairwise_complete_rows(table):
    df = table("a int, b int, c int", (1, 6, 7), (2, 4, 7), (3, 2, None), (None, 9, 8))
    rows_by_pair = {
        (r.column_a, r.column_b): r
        for r in correlation_matrix(df, list("abc")).collect()
    }
    assert rows_by_pair["a", "b"][2:] == (3, pytest.approx(-1))
    assert rows_by_pair["a", "c"][2:] == (2, None)
    assert correlation_matrix(df, ["a", "b"], absolute=True).first().r == pytest.approx(
        1
    )


def test_constant_column_has_null_correlation_across_partitions(spark):
    df = spark.range(0, 1003, numPartitions=7).withColumn("constant", F.lit(0.1))
    assert correlation_matrix(df, ["id", "constant"]).first().r is None


@pytest.mark.parametrize(
    ("pairs", "protected", "dropped_for"),
    [
        (["ab"], "", {"b": "a"}),
        (["ab"], "b", {"a": "b"}),
        (["ab"], "ab", {"b": "a"}),
        (["ab", "bc"], "", {"b": "a"}),
        (["ab", "bc"], "ab", {"b": "a", "c": "b"}),
        (["ab", "ac"], "b", {"a": "b"}),
        (["bc", "ac"], "ab", {"c": "a"}),
    ],
)
def test_prunes_correlated_columns(pairs, protected, dropped_for):
    dropped = choose_redundant_columns(
        {tuple(pair): 0.9 for pair in pairs}, list("abc"), list(protected)
    )
    assert {name: reason.partner for name, reason in dropped.items()} == dropped_for


def test_standardizes_with_sample_or_population_stddev(table):
    df = table("x int, constant double", (1, 0.1), (2, 0.1), (3, None), (None, 0.1))
    sample_scaled = standardize(df, df.columns).collect()
    assert sample_scaled == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0), (None, 0.0)]
    population_scaled = standardize(df, df.columns, population=True).collect()
    assert population_scaled[2] == (pytest.approx(1.224745), None)


def test_imputes_missing_values_with_zero_or_mean(table):
    df = table("x string, y double", ("2", 4.0), ("http://x", None), (None, 8.0))
    assert impute_numeric(df, ["x"], ["y"]).collect() == [
        (2.0, 4.0),
        (0.0, 6.0),
        (0.0, 8.0),
    ]


def test_indicator_names_round_trip_through_parquet(spark, table, tmp_path):
    values = ["B. sp. (x, `y`)", "b. SP. (x, `y`)", "", "name"]
    df = table("org_name string", *[[value] for value in values])
    vocabularies = encoding.fit_vocabularies(df, ["org_name"])
    encoded_df = encoding.one_hot(
        df, vocabularies, {"org_name": "org"}, keep_source=True
    )
    parquet_sink(encoded_df, str(tmp_path))

    stored_df = spark.read.parquet(str(tmp_path))
    decoded_df = stored_df.select(
        "org_name", *encoding.get_active_indicators(stored_df, ["org"])
    )
    assert dict(decoded_df.collect()) == {value: f"org_{value}" for value in values}


def test_raises_on_too_many_categories(spark):
    with pytest.raises(ValueError, match="more than 10 indicator columns"):
        encoding.fit_vocabularies(spark.range(11), ["id"], max_indicators=10)


def test_each_group_has_exactly_one_active_indicator(curated, model):
    encoded_df = model.transform(curated)
    groups = encoding.get_indicator_groups(encoded_df)
    assert list(groups) == ["type", "bao", "org"]
    for row in encoded_df.collect():
        assert [sum(row[name] for name in group) for group in groups.values()] == [
            1,
            1,
            1,
        ]


def test_model_round_trips_through_save_and_load(spark, model, tmp_path):
    assert model.pruned
    model.save(spark, str(tmp_path))
    assert FeatureModel.load(spark, str(tmp_path)) == model
