"""DuckDB reference SQL for the extraction queries."""

from assayframe.queries.inputs_sql import (
    DUMP_CTES,
    DUMP_TYPES,
    MEASURE_TYPES,
    SCOPED_CURATION_CTES,
    flat_view_cte,
)

EXTRACTION_PREDICATE = f"standard_value IS NOT NULL AND standard_relation = '=' AND standard_type IN {MEASURE_TYPES}"


def _export_select_list(columns: list[str]) -> str:
    text_columns = {
        name for name, data_type in DUMP_TYPES.items() if data_type == "TEXT"
    }
    return ", ".join(
        f"nullif({c}, '') AS {c}" if c in text_columns else c for c in columns
    )


ACTIVITY_VIEW = f"WITH {flat_view_cte()} SELECT * EXCLUDE (tid, molregno) FROM flat"

SCOPED_EXTRACTS = f"""
WITH {SCOPED_CURATION_CTES}
SELECT scope, activity_id, assay_id, registry_id, target_name, organism, standard_type,
    standard_value, standard_units
FROM flat JOIN scoped_targets USING (tid) WHERE {EXTRACTION_PREDICATE}"""

CAPPED_EXTRACT = f"""
{ACTIVITY_VIEW} WHERE {EXTRACTION_PREDICATE} ORDER BY activity_id, organism NULLS LAST LIMIT 1000000"""

JOIN_LOSS_REPORT = """
WITH fates AS (
    SELECT a.activity_id, p.molregno IS NULL AS lacks_properties,
        coalesce(c.n, 0) AS components,
        CASE WHEN s.assay_id IS NULL THEN 'no_assay' WHEN t.tid IS NULL THEN 'no_target'
             WHEN m.molregno IS NULL THEN 'no_molecule' WHEN u.molregno IS NULL THEN 'no_structure'
             WHEN components = 0 THEN 'no_component' WHEN components = 1 THEN 'one_component'
             ELSE 'several_components' END AS outcome
    FROM activities a
    LEFT JOIN assays s ON s.assay_id = a.assay_id
    LEFT JOIN target_dictionary t ON t.tid = s.tid
    LEFT JOIN (SELECT tid, count(*) AS n FROM target_components GROUP BY tid) c ON c.tid = t.tid
    LEFT JOIN molecule_dictionary m ON m.molregno = a.molregno
    LEFT JOIN compound_structures u ON u.molregno = a.molregno
    LEFT JOIN compound_properties p ON p.molregno = a.molregno)
SELECT outcome, count(activity_id) AS activity_count,
    sum(if(fates.outcome LIKE '%component%', greatest(components, 1), 0))::BIGINT AS view_rows,
    count(*) FILTER (lacks_properties) AS without_properties
FROM (SELECT unnest(['no_assay', 'no_target', 'no_molecule', 'no_structure', 'no_component',
                     'one_component', 'several_components']) AS outcome)
LEFT JOIN fates USING (outcome) GROUP BY outcome"""

EXPORT_ACTIVITY_DUMP = (
    f"WITH {flat_view_cte()} SELECT {_export_select_list(list(DUMP_TYPES))} FROM flat"
)

_STRICT_COLUMNS = """
    activity_id assay_id assay_type standard_type standard_value standard_units standard_relation
    potency_value activity_comment data_validity_comment potential_duplicate bao_endpoint src_id
    confidence_score registry_id canonical_smiles organism target_name""".split()

EXPORT_STRICT_DUMP = f"""
SELECT {_export_select_list(_STRICT_COLUMNS)}
FROM (SELECT * REPLACE (if(isfinite(standard_value), standard_value, NULL) AS standard_value,
                        potency_value::DOUBLE AS potency_value) FROM activities)
JOIN assays USING (assay_id)
JOIN (SELECT tid, pref_name AS target_name FROM target_dictionary) USING (tid)
JOIN target_components USING (tid)
JOIN component_sequences USING (component_id)
JOIN molecule_dictionary USING (molregno)
JOIN compound_structures USING (molregno)"""

LOAD_ACTIVITY_DUMP = f"WITH {DUMP_CTES} SELECT * FROM dump"
