"""DuckDB reference SQL for the exact profiling queries."""

from assayframe.queries.inputs_sql import (
    CURATION_CTES,
    DUMP_CTES,
    DUMP_TYPES,
    MEASURE_TYPES,
    SUMMARY,
    cells,
    histogram_ctes,
)

_TRUSTED_ROWS = "judged WHERE rules_passed >= 1"
_TEXT_COLUMNS = ", ".join(
    name for name, data_type in DUMP_TYPES.items() if data_type == "TEXT"
)
_NUMERIC_COLUMNS = ", ".join(
    name for name, data_type in DUMP_TYPES.items() if data_type != "TEXT"
)
_TYPE_NAMES = [name.lower().replace("text", "string") for name in DUMP_TYPES.values()]

NUMERIC_CELLS = f"WITH {CURATION_CTES} SELECT column_name, x FROM {cells(_TRUSTED_ROWS, _NUMERIC_COLUMNS, 'DOUBLE')}"
TEXT_CELLS = f"WITH {CURATION_CTES} SELECT column_name, x FROM {cells(_TRUSTED_ROWS, _TEXT_COLUMNS, 'TEXT')}"

_LABELS_CTE = """
    labels_by_stage AS (
        SELECT 'raw' AS name, potency_value AS x FROM judged WHERE rules_passed >= 5
        UNION ALL SELECT 'converted', potency_value FROM judged WHERE rules_passed >= 7
        UNION ALL SELECT 'imputed', label FROM judged WHERE rules_passed >= 7)"""

_OUTLIER_COLUMNS = "label, mw_freebase, alogp, hba, hbd, psa, num_ro5_violations"


def _describe_numeric_sql(source: str) -> str:
    return f"""
    SELECT column_name, count(x) AS value_count, {SUMMARY}
    FROM (SELECT unnest({_NUMERIC_COLUMNS.split(", ")}) AS column_name)
    LEFT JOIN {source} USING (column_name) GROUP BY column_name"""


def _describe_text_sql(source: str) -> str:
    return f"""
    SELECT column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(x) AS distinct_count,
        first(x ORDER BY n DESC, x) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT unnest({_TEXT_COLUMNS.split(", ")}) AS column_name)
    LEFT JOIN (SELECT column_name, x, count(x) AS n FROM {source} GROUP BY ALL) USING (column_name)
    GROUP BY column_name"""


def screened(source: str, id_columns: str) -> str:
    """Build the `screened` CTE: the label and six descriptors, unpivoted, with their IQR fences."""
    return f"""
    screened AS (
        SELECT *, quantile_cont(x, 0.25) OVER whole AS q1, median(x) OVER whole AS median,
            quantile_cont(x, 0.75) OVER whole AS q3,
            q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
            coalesce(x < lower_fence - 1e-9 OR x > upper_fence + 1e-9, false) AS is_outside
        FROM {cells(source, _OUTLIER_COLUMNS, "DOUBLE", id_columns)}
        WINDOW whole AS (PARTITION BY column_name))"""


CATEGORY_COUNTS = f"""
WITH {CURATION_CTES},
met(column_name, category) AS (
    SELECT 'data_validity_comment', data_validity_comment FROM judged
    UNION ALL SELECT 'standard_type', standard_type FROM judged WHERE rules_passed >= 2
    UNION ALL SELECT 'assay_type', assay_type FROM judged WHERE rules_passed >= 3
    UNION ALL SELECT 'standard_relation', standard_relation FROM judged WHERE rules_passed >= 4
    UNION ALL SELECT 'potential_duplicate', potential_duplicate::TEXT
        FROM judged WHERE rules_passed >= 7
    UNION ALL SELECT 'confidence_score', confidence_score::TEXT FROM curated)
SELECT column_name, category, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category NULLS LAST)::INT
        AS category_rank
FROM met WHERE category IS NOT NULL OR column_name = 'data_validity_comment'
GROUP BY column_name, category"""

FREQUENT_MEASURE_TYPES = f"""
WITH {CURATION_CTES}
SELECT standard_type, count(*) AS row_count, standard_type IN {MEASURE_TYPES} AS is_accepted
FROM judged WHERE rules_passed >= 2 GROUP BY standard_type HAVING count(standard_type) > 1000"""

DESCRIBE_NUMERIC = _describe_numeric_sql(f"({NUMERIC_CELLS})")

DESCRIBE_TEXT = _describe_text_sql(f"({TEXT_CELLS})")

DESCRIBE_ALL = f"""
WITH {DUMP_CTES} {_describe_numeric_sql(cells("dump", _NUMERIC_COLUMNS, "DOUBLE"))}
UNION ALL BY NAME {_describe_text_sql(cells("dump", _TEXT_COLUMNS, "TEXT"))}"""

NULL_COUNTS = f"""
WITH {DUMP_CTES}
SELECT column_name, count(*) AS null_count
FROM {cells("dump", ", ".join(DUMP_TYPES), "TEXT")} WHERE x IS NULL GROUP BY column_name"""

CATEGORY_SHARES = f"""
WITH {CURATION_CTES}
SELECT organism, count(*) AS row_count, 1e2 * count(*) / sum(count(*)) OVER () AS share_percent
FROM curated GROUP BY organism"""

COMPLETENESS_REPORT = f"""
WITH {CURATION_CTES},
counted AS (
    SELECT column_name, data_type, count(x) AS filled_count,
        count(position) - count(x) AS null_count, nullif(count(position), 0) AS n
    FROM (SELECT unnest({list(DUMP_TYPES)}) AS column_name, unnest({_TYPE_NAMES}) AS data_type)
    LEFT JOIN {cells(_TRUSTED_ROWS, ", ".join(DUMP_TYPES), "TEXT")} USING (column_name) GROUP BY ALL)
SELECT * EXCLUDE (n), round_even(1e4 * null_count / n, 0) / 100 AS null_percent,
    row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS null_rank
FROM counted"""

IMPUTATION_AUDIT = f"""
WITH {CURATION_CTES}, {_LABELS_CTE}
SELECT stage, count(name) AS row_count, count(name) - count(x) AS missing_count,
    if(stage = 'imputed',
       (SELECT count(label) - count(potency_value) FROM judged WHERE rules_passed >= 7), 0)
        AS recovered_count, {SUMMARY}
FROM (SELECT unnest(['raw', 'converted', 'imputed']) AS stage)
LEFT JOIN labels_by_stage ON name = stage GROUP BY stage"""

IMPUTATION_HISTOGRAMS = f"""
WITH {CURATION_CTES}, {_LABELS_CTE},
{histogram_ctes("(FROM labels_by_stage WHERE x IS NOT NULL AND name <> 'converted')", 40)}
SELECT name AS stage, bin_number, bin_start, bin_end, row_count FROM bins"""

OUTLIER_REPORT = f"""
WITH {CURATION_CTES}, {screened("curated", "scope")}
SELECT column_name, count(x) AS value_count, q1, median, q3, lower_fence, upper_fence,
    min(x) FILTER (NOT is_outside) AS lower_whisker,
    max(x) FILTER (NOT is_outside) AS upper_whisker,
    count(*) FILTER (is_outside) AS outlier_count,
    1e2 * count(*) FILTER (is_outside) / nullif(count(x), 0) AS outlier_percent
FROM (SELECT unnest({_OUTLIER_COLUMNS.split(", ")}) AS column_name)
LEFT JOIN screened USING (column_name) GROUP BY ALL"""

FLAG_OUTLIERS = f"""
WITH {CURATION_CTES}, {screened("curated", "activity_id, organism")}
SELECT activity_id, organism, bool_or(is_outside) AS is_outlier,
    coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (is_outside), '')
        AS outlier_columns
FROM screened WHERE column_name <> 'label' GROUP BY ALL"""

EXTREME_MOLECULES = f"""
WITH {CURATION_CTES}
SELECT ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY score DESC NULLS LAST, activity_id, organism)
        ::INT AS place,
    activity_id, organism, canonical_smiles, mw_freebase, label
FROM (SELECT *, unnest(['heaviest', 'most_potent']) AS ranking,
          unnest([mw_freebase, round(label, 9)]) AS score FROM curated)
QUALIFY place <= 3"""
