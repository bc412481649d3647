"""Tests that approximate statistics stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from assayframe.queries import archive, archive_sql, profiling, profiling_sql
from tests.compare import to_rows, run_sql


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_values_by_column(data_dir, cells_sql):
    query = f"SELECT column_name, list(x) FROM ({cells_sql}) WHERE x IS NOT NULL GROUP BY ALL"
    return dict(to_rows(run_sql(data_dir, query)))


def assert_within_rank_error(estimate, values, quantile):
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_quartile_estimates(spark, data_dir):
    values_by_column = collect_values_by_column(data_dir, profiling_sql.NUMERIC_CELLS)
    rows = profiling.approx_describe_numeric(spark, data_dir).collect()
    assert len(rows) == 14
    for row in rows:
        if not (values := values_by_column.get(row.column_name)):
            assert row[1:] == (0, *[None] * 6)
            continue
        assert (row.value_count, row.mean) == (
            len(values),
            pytest.approx(np.mean(values)),
        )
        assert (row.minimum, row.maximum) == (min(values), max(values))
        for estimate, quantile in (row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75):
            assert_within_rank_error(estimate, values, quantile)


def test_outlier_counts_are_exact_for_estimated_iqr_fences(spark, data_dir):
    rows = profiling.approx_outlier_report(spark, data_dir).collect()
    assert len(rows) == 6
    for row in rows:
        query = f"SELECT {row.column_name}::DOUBLE AS x FROM compound_properties WHERE x NOT NULL"
        values = run_sql(data_dir, query)["x"].to_numpy()
        if len(values) == 0:
            assert row[1:] == (0, None, None, None, None, 0)
            continue
        assert_within_rank_error(row.q1, values, 0.25)
        assert_within_rank_error(row.q3, values, 0.75)
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)
        is_outlier = (values < row.lower_fence - 1e-9) | (
            values > row.upper_fence + 1e-9
        )
        assert (row.value_count, row.outlier_count) == (len(values), is_outlier.sum())


def test_distinct_count_estimates(spark, data_dir):
    values_by_column = collect_values_by_column(data_dir, profiling_sql.TEXT_CELLS)
    rows = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 13
    for row in rows:
        values = values_by_column.get(row.column_name, [])
        assert row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05)


def test_frequent_values(spark, data_dir):
    rows = profiling.approx_frequent_values(spark, data_dir).collect()
    values_by_column = collect_values_by_column(data_dir, profiling_sql.TEXT_CELLS)
    assert {row.column_name for row in rows} <= values_by_column.keys()
    for name, values in values_by_column.items():
        counts, n = Counter(values), len(values)
        rows_by_value = {
            row.frequent_value: row for row in rows if row.column_name == name
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * n
        } <= rows_by_value.keys()
        for value, row in rows_by_value.items():
            assert counts[value] >= 0.009 * n and row.value_count == n
            assert abs(row.count_estimate - counts[value]) <= 0.001 * n


def test_density_curves(spark, data_dir):
    expected = sorted(to_rows(run_sql(data_dir, archive_sql.EXACT_LABEL_DENSITIES)))
    actual = sorted(archive.label_density_curves(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    peaks = {
        name: density for name, *_, density in sorted(expected, key=lambda row: row[-1])
    }
    for row, (name, _, x, bandwidth, density) in zip(actual, expected):
        assert (row.x, row.bandwidth) == pytest.approx((x, bandwidth))
        assert row.density == pytest.approx(density, abs=0.0005 * peaks[name])
