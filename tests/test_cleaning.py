"""Tests for unit conversion, labels, quality rules and scopes, using hand-computed results."""

import pytest

from assayframe.operators import cleaning
from assayframe.operators.scopes import Scope, filter_target
from assayframe.sources.schemas import VIEW_COLUMNS, flat_schema

VALID_ROW = {
    "standard_type": "IC50",
    "standard_value": 100.0,
    "standard_units": "nM",
    "standard_relation": "=",
    "potential_duplicate": 0,
    "assay_type": "B",
    "alogp": 2.0,
    "hba": 4,
    "hbd": 1,
    "psa": 60.0,
    "rtb": 3,
    "num_ro5_violations": 0,
}

# Each case is (value, unit, reported potency, expected label).
LABEL_CASES = [
    (100.0, "nM", None, 7.0),
    (100.0, "nM", 6.5, 6.5),
    (100.0, " NM\xa0", None, 7.0),
    (1.0, "uM", None, 6.0),
    (1.0, "microM", None, 6.0),
    (1.0, "\t\N{MICRO SIGN}M", None, 6.0),
    (1.0, "\N{GREEK SMALL LETTER MU}M", None, None),
    (1.0, "pM", None, 12.0),
    (1.0, "mM", None, 3.0),
    (1.0, "M", None, 0.0),
    (1000.0, None, None, 6.0),
    (0.1, None, None, 1.0),
    (100.0, None, 7.0, None),
    (1000.0, "", None, None),
    (5.0, "ug.mL-1", 6.0, None),
    (0.0, "nM", None, None),
    (-1.0, "nM", None, None),
    (-1.0, "nM", 6.0, 6.0),
]

# Each case is (overrides applied to VALID_ROW, rules expected to fail).
VALIDATION_CASES = [
    ({}, ""),
    ({"data_validity_comment": "Manually validated"}, ""),
    ({"data_validity_comment": "outside typical range"}, ""),
    ({"data_validity_comment": "Outside typical range"}, "validity"),
    ({"alogp": None}, "descriptors"),
    ({"standard_type": "ic50"}, "type"),
    ({"assay_type": None}, "assay"),
    ({"standard_relation": ">"}, "relation"),
    ({"standard_value": None}, "value,unit,label"),
    ({"standard_units": "%", "potency_value": 6.0}, "unit"),
    ({"potential_duplicate": None}, "duplicate"),
    ({"standard_value": 0.0, "potential_duplicate": 1}, "duplicate,label"),
]


@pytest.fixture
def faulty_view(table):
    rows = [
        {**VALID_ROW, **overrides, "activity_id": n}
        for n, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    return table(
        flat_schema(VIEW_COLUMNS), *[[row.get(c) for c in VIEW_COLUMNS] for row in rows]
    )


def test_derives_labels_from_value_unit_and_reported_potency(table):
    schema = "standard_value double, standard_units string, potency_value double, expected double"
    for row in cleaning.convert_units(table(schema, *LABEL_CASES)).collect():
        assert row.label == pytest.approx(row.expected), row


def test_unit_factors_can_be_overridden(table):
    df = table(
        "standard_value double, standard_units string", (2.0, "nmol/L"), (2.0, "nM")
    )
    converted_df = cleaning.to_molar(df, {"nmol/l": 1e-9})
    assert [row.value_molar for row in converted_df.collect()] == [2e-9, None]


def test_cleaning_keeps_exactly_the_valid_rows(faulty_view):
    valid_ids = {
        row.activity_id for row in cleaning.clean_measurements(faulty_view).collect()
    }
    assert valid_ids == {
        n for n, (_, failed_rules) in enumerate(VALIDATION_CASES) if not failed_rules
    }


def test_quarantine_lists_all_failed_rules(faulty_view):
    rejected_df = cleaning.rejected_measurements(faulty_view).select(
        "activity_id", "failed_rules"
    )
    assert dict(rejected_df.collect()) == {
        n: failed_rules
        for n, (_, failed_rules) in enumerate(VALIDATION_CASES)
        if failed_rules
    }


def test_drops_non_numeric_values_without_raising(table):
    df = table("value string", ["12.5"], ["http://x"], ["NaN"], ["Infinity"], [None])
    assert [row.value for row in cleaning.require_numeric(df, "value").collect()] == [
        12.5
    ]


def test_accepts_boolean_duplicate_flag(table):
    df = table("n int, potential_duplicate boolean", (1, False), (2, True), (3, None))
    assert cleaning.drop_flagged_duplicates(df).collect() == [(1,)]


def test_scope_filters_by_name_and_organism(table):
    targets_df = table(
        "tid int, pref_name string, organism string",
        (1, "VEGFR2", "Homo sapiens"),
        (2, "epidermal GROWTH factor receptor erbB1", "Homo sapiens"),
        (3, "EGFR", "Mus musculus"),
        (4, "EGFR", "homo sapiens"),
        (5, "Epidermal growth  factor receptor", "Homo sapiens"),
        (6, None, "Homo sapiens"),
    )
    assert [row.tid for row in Scope("EGFR", "HUMAN").select(targets_df).collect()] == [
        1,
        2,
    ]
    assert [row.tid for row in filter_target(targets_df, ["ERBB", "%"]).collect()] == [
        2
    ]
