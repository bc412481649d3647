"""DuckDB reference SQL for the final output tables of the merge and streaming queries."""

from assayframe.queries.graphs_sql import GRAPH_CTES
from assayframe.queries.inputs_sql import (
    CURATION_CTES,
    DUMP_CTES,
    KEYS,
    RULES,
    converted,
    curation,
    flat_view_cte,
)
from assayframe.queries.replicates_sql import REPLICATE_STATS

_WORKING_VALUES = """
    if(isfinite(standard_value), standard_value, NULL) AS standard_value,
    potency_value::DOUBLE AS potency_value"""

_MERGED = f"""
    winners AS (
        SELECT * REPLACE ({_WORKING_VALUES}) FROM activity_revisions
        QUALIFY row_number()
            OVER (PARTITION BY activity_id ORDER BY revised_at DESC, revision_id DESC) = 1),
    merged AS (
        SELECT * REPLACE ({_WORKING_VALUES}) FROM activities ANTI JOIN winners USING (activity_id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (revised_at, withdrawn) FROM winners WHERE NOT withdrawn)"""

_REBUILT = f"""{_MERGED}, {flat_view_cte("merged", "new_flat")},
    {curation("(SELECT *, 'all' AS scope FROM new_flat)", prefix="new_")}"""

MERGE_ACTIVITY_REVISIONS = f"WITH {_MERGED} SELECT * FROM merged"

REFRESH_CONSENSUS = f"""
WITH {CURATION_CTES}, {_REBUILT}
SELECT {KEYS},
    CASE WHEN o.label IS NULL THEN 'added' WHEN n.label IS NULL THEN 'removed' ELSE 'relabelled' END
        AS change_type,
    o.label AS old_label, n.label AS new_label
FROM curated o FULL JOIN new_curated n USING ({KEYS})
WHERE coalesce(abs(o.label - n.label) > 1e-9, true)"""

STREAM_CLEAN_MEASUREMENTS = f"""
WITH {CURATION_CTES}
SELECT activity_id, registry_id, target_name, organism, standard_type, value_molar, label
FROM judged WHERE rules_passed = 9"""

STREAM_REPLICATE_STATS = REPLICATE_STATS

STREAM_LATEST_REVISIONS = f"""
WITH {_MERGED}
SELECT activity_id, revision_id, revised_at, withdrawn, assay_id, molregno, standard_type,
    standard_value, standard_units, potency_value
FROM winners"""

STREAM_CONSENSUS_REFRESH = (
    f"WITH {_REBUILT} SELECT {KEYS}, row_count, label FROM new_curated"
)

STREAM_DAILY_QUALITY = f"""
SELECT revised_at::DATE AS revision_day, count(*) AS revision_count,
    count(*) FILTER (withdrawn) AS withdrawn_count,
    count(*) FILTER (NOT withdrawn AND value_molar IS NULL) AS unconverted_count,
    count(label) FILTER (NOT withdrawn AND value_molar IS NOT NULL) AS labelled_count,
    avg(label) FILTER (NOT withdrawn AND value_molar IS NOT NULL) AS mean_label
FROM {converted("(SELECT DISTINCT * FROM activity_revisions)")} GROUP BY ALL"""

STREAM_STRUCTURE_GRAPHS = f"""
WITH {GRAPH_CTES}
SELECT DISTINCT canonical_smiles, smiles IS NOT NULL AS is_valid, len(atom_list)::INT AS atom_count,
    len(bond_list)::INT AS bond_count, graph_data
FROM compound_structures LEFT JOIN graph_documents ON smiles = canonical_smiles
WHERE canonical_smiles IS NOT NULL"""

STREAM_DUMP_STAGE_COUNTS = f"""
WITH {DUMP_CTES}
SELECT CASE WHEN is_header THEN 'header' WHEN rules_passed IS NULL THEN 'quarantined'
            ELSE coalesce({RULES}[rules_passed + 1], 'accepted') END AS outcome,
    count(*) AS record_count, min(record_id) AS first_record_id
FROM records LEFT JOIN dump_judged USING (record_id) GROUP BY ALL"""
