"""DuckDB SQL reference implementations of the cleaning queries."""

from assayframe.queries.graphs_sql import GRAPH_CTES
from assayframe.queries.inputs_sql import (
    CURATION_CTES,
    KEYS,
    RULES,
    SCOPED_CURATION_CTES,
    SCOPES,
    converted,
)

CONVERT_UNITS = f"""
SELECT activity_id, units_norm, value_molar,
    value_molar IS NOT NULL AND standard_units IS NULL AS unit_inferred,
    if(value_molar IS NULL, NULL, label) AS label
FROM {converted("activities")}"""

UNIT_USAGE_REPORT = f"""
SELECT standard_type, units_norm, count(*) AS activity_count, count(value_molar) AS converted_count,
    count(potency_value) FILTER (value_molar IS NULL) AS lost_labels,
    count(label) - count(potency_value) AS recovered_labels,
    if(avg(gap) < 1e-6, 0, avg(gap)) AS mean_gap
FROM (SELECT *, abs(potency_value + log10(if(value_molar > 0, value_molar, NULL))) AS gap
      FROM {converted("activities")})
GROUP BY ALL"""

CLEAN_MEASUREMENTS = f"""
WITH {CURATION_CTES}
SELECT activity_id, assay_id, registry_id, {KEYS}, standard_value, value_molar, label
FROM judged WHERE rules_passed = 9"""

REJECTED_MEASUREMENTS = f"""
WITH {CURATION_CTES}
SELECT activity_id, {RULES}[rules_passed + 1] AS first_rule,
    array_to_string(list_where({RULES}, fails), ',') AS failed_rules, count(*) AS view_rows
FROM judged WHERE rules_passed < 9 GROUP BY ALL"""

STAGE_COUNTS = f"""
WITH {SCOPED_CURATION_CTES}, {GRAPH_CTES},
reached AS (
    SELECT scope, unnest(range(rules_passed + 1)) AS stage_number FROM judged
    UNION ALL SELECT scope, 10 FROM replicates
    UNION ALL SELECT scope, 11 FROM curated
    UNION ALL SELECT scope, 12 FROM curated JOIN readable ON smiles = canonical_smiles)
SELECT scope, stage_number::INT AS stage_number,
    (['joined'] || {RULES} || ['grouped', 'reconciled', 'graph'])[stage_number + 1] AS stage,
    count(reached.scope) AS rows_left,
    coalesce(lag(rows_left) OVER (PARTITION BY scope ORDER BY stage_number) - rows_left, 0)
        AS rows_removed
FROM (SELECT scope, unnest(range(13)) AS stage_number FROM (SELECT unnest({SCOPES}) AS scope))
LEFT JOIN reached USING (scope, stage_number) GROUP BY scope, stage_number"""

TARGET_YIELD = f"""
WITH {CURATION_CTES},
measured AS (SELECT tid, count(*) AS n FROM activities JOIN assays USING (assay_id) GROUP BY tid)
SELECT tid, pref_name AS target_name, organism AS target_organism, coalesce(n, 0) AS activity_count,
    count(label) AS clean_count, count(DISTINCT molregno) AS molecule_count,
    min(label) AS min_label, median(label) AS median_label, max(label) AS max_label
FROM target_dictionary LEFT JOIN measured USING (tid)
LEFT JOIN (SELECT DISTINCT tid, activity_id, molregno, label FROM clean) USING (tid)
GROUP BY ALL"""
