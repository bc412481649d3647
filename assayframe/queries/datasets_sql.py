"""DuckDB reference SQL for the dataset queries."""

from assayframe.queries.features_sql import features, feature_fit_ctes, snap_to_zero
from assayframe.queries.graphs_sql import GRAPH_CTES
from assayframe.queries.inputs_sql import (
    CURATION_CTES,
    DESCRIPTORS,
    DUMP_CTES,
    KEYS,
    SCOPED_CURATION_CTES,
    SCOPES,
    SUMMARY,
    cells,
    histogram_ctes,
)
from assayframe.queries.profiling_sql import screened

DATASET_CTES = f"""{SCOPED_CURATION_CTES}, {GRAPH_CTES}, {feature_fit_ctes()},
    datasets AS (
        SELECT scope, canonical_smiles, label AS target, graph_data, registry_id, {features()},
            len(atom_list) AS atom_count
        FROM encoded JOIN moments USING (scope) JOIN graph_documents ON smiles = canonical_smiles),
    kept AS (
        SELECT * FROM (SELECT scope, unnest({DESCRIPTORS.split(", ")}) AS column_name,
                           unnest(range(7)) AS position FROM (SELECT unnest({SCOPES}) AS scope))
        ANTI JOIN pruned USING (scope, column_name)),
    variants AS (
        SELECT scope, scope || '_meta' AS variant,
            (4 + count(*) + (SELECT count(*) FROM indicators i WHERE i.scope = kept.scope))::INT
                AS column_count,
            string_agg(column_name, ',' ORDER BY position) AS descriptors
        FROM kept GROUP BY scope
        UNION ALL SELECT DISTINCT scope, scope || '_graph', 3, '' FROM kept)"""

_DUMP_CANDIDATES = f"assay_id, {DESCRIPTORS}, max_phase, confidence_score, value_molar"
_DUMP_FEATURE_CTES = (
    f"{DUMP_CTES}, {feature_fit_ctes('dump_curated', _DUMP_CANDIDATES)}"
)

BUILD_DATASET_WITH_METADATA = f"""
WITH RECURSIVE {DATASET_CTES}
SELECT * EXCLUDE (scope, atom_count) FROM datasets WHERE scope = 'human'"""

BUILD_EGFR_DATASET = f"""
WITH RECURSIVE {DATASET_CTES}
SELECT * EXCLUDE (scope, atom_count) FROM datasets WHERE scope = 'human_egfr'"""

BUILD_DATASET_GRAPH_ONLY = f"""
WITH {CURATION_CTES}, {GRAPH_CTES}
SELECT canonical_smiles, label AS target, graph_data
FROM curated JOIN graph_documents ON smiles = canonical_smiles"""

GRAPH_CONTENT_PROFILE = f"""
WITH {CURATION_CTES}, {GRAPH_CTES},
contents AS (
    SELECT smiles, column_name, x, count(*) AS n
    FROM ({cells("atoms", "symbol, formal_charge, num_explicit_hs, is_aromatic", "TEXT", "smiles")}
          UNION ALL {cells("bonds", "bond_type", "TEXT", "smiles")})
    GROUP BY ALL)
SELECT column_name AS feature, x AS feature_value, sum(n)::BIGINT AS occurrences,
    count(*) AS row_count
FROM curated JOIN contents ON smiles = canonical_smiles GROUP BY ALL"""

BUILD_ALL_VARIANTS = f"""
WITH RECURSIVE {DATASET_CTES}
SELECT variant, count(target) AS row_count, column_count, descriptors,
    count(DISTINCT canonical_smiles) AS structure_count,
    coalesce(sum(atom_count), 0)::BIGINT AS atom_count,
    min(target) AS min_target, avg(target) AS mean_target, max(target) AS max_target
FROM variants LEFT JOIN datasets USING (scope) GROUP BY ALL"""

PUBLISH_RUN = f"""
SELECT variant, if(variant LIKE '%egfr%', 'EGFR', 'ALL') AS target_scope,
    if(variant LIKE 'human%', 'HUMAN', 'ALL') AS organism_scope,
    if(variant LIKE '%meta', 'WITH_METADATA', 'GRAPH_ONLY') AS feature_mode,
    'dataset://' || variant AS uri,
    'runs/2025-04-01/20250401T063000/' || variant || '.parquet' AS path, row_count
FROM ({BUILD_ALL_VARIANTS})"""

DATASET_STATISTICS = f"""
WITH RECURSIVE {DATASET_CTES},
described AS (
    SELECT column_name, count(x) AS value_count, {SUMMARY}
    FROM (SELECT column_name FROM kept WHERE scope = 'all' UNION ALL SELECT 'target')
    LEFT JOIN {cells("datasets WHERE scope = 'all'", f"target, {DESCRIPTORS}", "DOUBLE")}
        USING (column_name)
    GROUP BY column_name)
SELECT column_name, value_count,
    {", ".join(f"{snap_to_zero(c)} AS {c}" for c in "mean sd minimum q1 median q3 maximum".split())}
FROM described"""

VARIANT_COLUMN_STATISTICS = f"""
WITH RECURSIVE {DATASET_CTES}
SELECT scope || '_meta' AS dataset_name, column_name, count(x) AS value_count, {SUMMARY}
FROM (SELECT scope, column_name, x
      FROM {cells("datasets", "target, " + DESCRIPTORS, "DOUBLE", "scope")}
      UNION ALL
      SELECT scope, indicator, (indicator IN (type_column, bao_column, org_column))::DOUBLE
      FROM datasets JOIN indicators USING (scope))
WHERE x IS NOT NULL GROUP BY ALL"""

VARIANT_LABEL_HISTOGRAMS = f"""
WITH RECURSIVE {DATASET_CTES}, {histogram_ctes("(SELECT scope AS name, target AS x FROM datasets)", 30)}
SELECT * RENAME (name AS scope) FROM bins"""

ORGANISM_SHARES = f"""
WITH RECURSIVE {DATASET_CTES}
SELECT scope || '_meta' AS variant, indicator[5:] AS organism_group,
    count(*) FILTER (indicator = org_column) AS row_count,
    1e2 * count(*) FILTER (indicator = org_column) / count(*) AS share_percent
FROM datasets JOIN indicators USING (scope) WHERE family = 2 GROUP BY ALL"""

DUMP_TO_MODEL_TABLE = f"""
WITH RECURSIVE {_DUMP_FEATURE_CTES}
SELECT {KEYS}, registry_id, canonical_smiles, label, {features("population")}
FROM encoded JOIN moments USING (scope)"""

EXPLORATION_REPORT = f"""
WITH RECURSIVE {_DUMP_FEATURE_CTES}, {screened("dump_curated", KEYS)}
SELECT 'loaded_rows' AS metric, count(*)::DOUBLE AS metric_value FROM dump
UNION ALL SELECT 'ic50_rows', count(*)
    FROM dump_judged WHERE rules_passed >= 2 AND standard_type = 'IC50'
UNION ALL SELECT 'recovered_labels', count(label) - count(potency_value)
    FROM dump_judged WHERE rules_passed >= 7
UNION ALL SELECT 'clean_rows', count(*) FROM dump_clean
UNION ALL SELECT 'replicate_groups', count(*) FROM dump_replicates
UNION ALL SELECT 'conflicting_groups', count(*) FROM dump_replicates WHERE is_conflict
UNION ALL SELECT 'final_rows', count(*) FROM dump_curated
UNION ALL SELECT 'pruned_columns', count(*) FROM pruned
UNION ALL SELECT 'indicator_columns', count(*) FROM indicators
UNION ALL SELECT 'outlier_rows', count(DISTINCT ({KEYS}))
    FROM screened WHERE is_outside AND column_name <> 'label'
UNION ALL SELECT 'label_min', min(label) FROM dump_curated
UNION ALL SELECT 'label_mean', avg(label) FROM dump_curated
UNION ALL SELECT 'label_max', max(label) FROM dump_curated"""
