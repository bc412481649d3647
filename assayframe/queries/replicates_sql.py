"""DuckDB reference SQL for the replicate queries."""

from assayframe.queries.extraction_sql import EXPORT_STRICT_DUMP
from assayframe.queries.inputs_sql import (
    CURATION_CTES,
    DESCRIPTORS,
    KEYS,
    SCOPED_CURATION_CTES,
    curation,
)

_CONFLICTS = f"""
    conflicts AS (
        SELECT scope,
            row_number() OVER (PARTITION BY scope ORDER BY round(sd_label, 9) DESC, {KEYS})::INT
                AS conflict_rank,
            {KEYS}, row_count, mean_label, sd_label,
            count(*) OVER (PARTITION BY scope) AS scope_conflicts
        FROM replicates WHERE is_conflict QUALIFY conflict_rank <= 3)"""

REPLICATE_STATS = f"""
WITH {CURATION_CTES} SELECT {KEYS}, row_count, mean_label, sd_label, is_conflict FROM replicates"""

RECONCILE_REPLICATES = f"""
WITH {CURATION_CTES}
SELECT {KEYS}, label, activity_id, assay_id, registry_id, canonical_smiles, standard_value,
    value_molar, activity_comment, confidence_score, max_phase, {DESCRIPTORS}
FROM curated"""

HUMAN_EGFR_CONSENSUS = f"""
WITH {SCOPED_CURATION_CTES}
SELECT {KEYS}, registry_id, canonical_smiles, row_count, label
FROM curated WHERE scope = 'human_egfr'"""

TOP_CONFLICTS = f"WITH {SCOPED_CURATION_CTES}, {_CONFLICTS} SELECT * FROM conflicts"

CONFLICT_MEMBERS = f"""
WITH {CURATION_CTES}, {_CONFLICTS}
SELECT conflict_rank, {KEYS}, activity_id, standard_value, label
FROM conflicts JOIN clean USING ({KEYS})"""

# `OFFSET 0` blocks predicate pushdown into the joins, which makes DuckDB fail on larger tables.
RECONCILE_BY_SMILES = f"""
WITH padded AS (
    SELECT *, 'all' AS scope, '' AS standard_inchi_key, '' AS bao_format, 0 AS mw_freebase,
        0 AS alogp, 0 AS hba, 0 AS hbd, 0 AS psa, 0 AS rtb, 0 AS num_ro5_violations
    FROM ({EXPORT_STRICT_DUMP} OFFSET 0)),
{curation("padded")}
SELECT coalesce(canonical_smiles, 'Unknown') AS canonical_smiles, target_name, organism,
    standard_type, count(*) AS row_count, avg(label) AS label, min(activity_id) AS activity_id,
    arg_min(registry_id, activity_id) AS registry_id, arg_min(src_id, activity_id) AS src_id
FROM clean GROUP BY ALL HAVING count(*) = 1 OR stddev_samp(clean.label) <= 1 + 1e-9"""

RECONCILE_WITHOUT_FANOUT = f"""
WITH {CURATION_CTES},
once AS (
    SELECT {KEYS}, count(*) AS activity_count, avg(label) AS mean_label,
        coalesce(stddev_samp(label) > 1 + 1e-9, false) AS is_conflict
    FROM (SELECT DISTINCT {KEYS}, activity_id, label FROM clean) GROUP BY ALL)
SELECT {KEYS}, row_count, activity_count, once.mean_label, once.is_conflict,
    once.is_conflict <> replicates.is_conflict AS verdict_changed
FROM once JOIN replicates USING ({KEYS})"""

MIXED_REPLICATE_GROUPS = f"""
WITH {CURATION_CTES}
SELECT {KEYS}, row_count, is_conflict, count(DISTINCT tid) AS target_count,
    count(DISTINCT molregno) AS molecule_count,
    count(DISTINCT clean.canonical_smiles) AS smiles_count
FROM clean JOIN replicates USING ({KEYS})
GROUP BY ALL HAVING target_count > 1 OR molecule_count > 1"""

KEY_UNIQUENESS = f"WITH {CURATION_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation_name, '{key}' AS key_columns,
        coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
        count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_repeats,
        distinct_keys = row_count AS is_unique
    FROM (SELECT count(*) AS n FROM {source} GROUP BY {key})"""
    for relation, source, keys in [
        (
            "compound_structures",
            "compound_structures",
            ["standard_inchi_key", "canonical_smiles"],
        ),
        ("activity_view", "flat", ["activity_id", "activity_id,organism"]),
        (
            "reconcile_replicates",
            "curated",
            ["activity_id", "activity_id,organism", "registry_id"],
        ),
    ]
    for key in keys
)
