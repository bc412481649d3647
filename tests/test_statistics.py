"""Check ranks, quartiles, outliers and profiles against NumPy and hand-computed values."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayframe.operators import profile
from assayframe.operators.distributions import histogram
from assayframe.operators.ordering import limit_rows, add_row_number
from assayframe.operators.outliers import flag_outliers, iqr_outlier_report
from assayframe.operators.statistics import SUMMARY, describe_groups

VALUES = st.one_of(
    st.none(), st.sampled_from([0.1, 2.0]), st.floats(-1e6, 1e6, width=32)
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    groups=st.lists(st.lists(VALUES, min_size=1, max_size=40), min_size=5, max_size=12)
)
def test_summary_statistics_match_numpy(table, at_scale, groups):
    df = table(
        "g int, x double", *[(g, x) for g, values in enumerate(groups) for x in values]
    )
    summary_rows = describe_groups(df, "g", "x").collect()
    assert len(summary_rows) == len(groups)
    for row in summary_rows:
        non_null = [x for x in groups[row.g] if x is not None]
        expected = [None] * len(SUMMARY)
        if non_null:
            stddev = np.std(non_null, ddof=1) if len(non_null) > 1 else None
            expected = [
                np.mean(non_null),
                stddev,
                *np.quantile(non_null, [0, 0.25, 0.5, 0.75, 1]),
            ]
        assert (row.row_count, row.value_count) == (len(groups[row.g]), len(non_null))
        for name, value in zip(SUMMARY, expected):
            assert row[name] == (
                None if value is None else pytest.approx(value, 1e-9, 1e-7)
            )


def test_row_numbers_are_consecutive_across_partitions(spark, at_scale):
    df = spark.range(5000).withColumn("g", (F.col("id") % 10 == 0).cast("int"))
    ranked_rows = add_row_number(df, "g", [F.desc("id")], "rank").collect()
    for group in 0, 1:
        ranks = [
            row.rank for row in sorted(ranked_rows, reverse=True) if row.g == group
        ]
        assert ranks == list(range(1, len(ranks) + 1))


@pytest.mark.parametrize("cap", [0, 1, 4, 299, 300, 301])
def test_limit_rows_is_exact_with_duplicate_keys(spark, at_scale, cap):
    df = spark.range(300).select((F.col("id") % 100).alias("key"), "id")
    assert (
        sorted(limit_rows(df, cap, "key", ["id"]).collect())
        == sorted(df.collect())[:cap]
    )


def test_outliers_are_strictly_outside_iqr_fences(table):
    df = table(
        "x double, y int, z int", *[(x, 5, None) for x in (1.0, 2.0, 3.0, 10.0, None)]
    )
    assert sorted(iqr_outlier_report(df, ["x", "y", "z"]).collect()) == [
        ("x", 4, 1.75, 2.5, 4.75, -2.75, 9.25, 1.0, 3.0, 1, 25.0),
        ("y", 5, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 0, 0.0),
        ("z", 0, None, None, None, None, None, None, None, 0, None),
    ]
    flagged_df = flag_outliers(df, ["x", "y", "z"])
    assert flagged_df.filter("is_outlier").collect() == [(10.0, 5, None, "x", True)]
    assert flagged_df.count() == 5


def test_histogram_includes_upper_bound_and_widens_constant_range(table):
    varying_rows = [("a", x) for x in (0.0, 1.0, 4.0, float("inf"), None)]
    df = table("g string, x double", *varying_rows, ("b", 2.0), ("c", float("nan")))
    bins = sorted(histogram(df, "x", 4, by="g").collect())
    assert [row.row_count for row in bins] == [1, 1, 0, 1, 0, 0, 1, 0]
    assert (bins[4].bin_start, bins[7].bin_end) == (1.5, 2.5)


def test_null_percentages_are_rounded_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "IF(id < 1, NULL, 1) `a.b`", "IF(id < 3, NULL, '') c"
    )
    assert sorted(profile.completeness_report(df).collect()) == [
        ("a.b", "int", 799, 1, 0.12, 2),
        ("c", "string", 797, 3, 0.38, 1),
    ]


def test_shape_summary_groups_columns_by_type(table):
    df = table("a int, b string, c int", (1, "x", 2), (None, None, None))
    assert sorted(profile.shape_summary(df).collect()) == [
        (2, 3, "int", ["a", "c"], 2),
        (2, 3, "string", ["b"], 1),
    ]
