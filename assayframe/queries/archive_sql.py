"""The results of the archive queries, stated in DuckDB SQL."""

from assayframe.queries.graphs_sql import GRAPH_CTES, graph_ctes
from assayframe.queries.inputs_sql import CURATION_CTES, SCOPES, SUMMARY, histogram_ctes

_GRAPH_CTES = graph_ctes("SELECT input_smiles AS smiles FROM archived_datasets")
_ARCHIVE_CTE = """
    archive AS (
        SELECT *, if(isfinite(target_pic50), target_pic50, NULL) AS x FROM archived_datasets)"""

AUDIT_ARCHIVED_DATASETS = f"""
WITH {_ARCHIVE_CTE}, {_GRAPH_CTES},
expected AS (
    SELECT scope || unnest(['_meta', '_graph']) AS dataset_name, true AS is_expected
    FROM (SELECT unnest({SCOPES}) AS scope))
SELECT dataset_name,
    CASE WHEN count(row_id) = 0 THEN 'missing' WHEN is_expected THEN 'ok' ELSE 'unexpected' END
        AS status,
    count(row_id) AS row_count, count(row_id) - count(input_smiles) AS null_smiles,
    count(row_id) - count(meta_organism) AS null_organisms,
    count(input_smiles) - count(smiles) AS invalid_structures,
    count(row_id) FILTER (target_pic50 IS NULL OR isnan(target_pic50)) AS missing_labels,
    count(row_id) FILTER (isinf(target_pic50)) AS infinite_labels, {SUMMARY}
FROM archive LEFT JOIN readable ON smiles = input_smiles FULL JOIN expected USING (dataset_name)
GROUP BY dataset_name, is_expected"""

ORGANISM_SCOPE_AUDIT = """
SELECT dataset_name, meta_organism, count(*) AS row_count,
    CASE coalesce(meta_organism, 'Unknown')
        WHEN 'Homo sapiens' THEN 'human' WHEN 'Unknown' THEN 'unknown' ELSE 'foreign' END AS verdict
FROM archived_datasets WHERE dataset_name LIKE '%human%' GROUP BY dataset_name, meta_organism
QUALIFY count(meta_organism) OVER (PARTITION BY dataset_name) > 0"""

DATASET_LABEL_HISTOGRAMS = f"""
WITH {_ARCHIVE_CTE}, {histogram_ctes("(SELECT dataset_name AS name, x FROM archive WHERE x NOT NULL)", 30)}
SELECT * RENAME (name AS dataset_name) FROM bins"""

# The query itself pools nearby labels, and may differ from this by 0.1% of a curve's peak.
EXACT_LABEL_DENSITIES = f"""
WITH {_ARCHIVE_CTE},
grid AS (
    SELECT dataset_name, unnest(range(200))::INT AS point_number, min(x) AS low, max(x) AS high,
        stddev_samp(x) * pow(count(x), -0.2) AS bandwidth
    FROM archive GROUP BY dataset_name HAVING low < high),
points AS (SELECT *, low + (high - low) * point_number / 199 AS point FROM grid)
SELECT dataset_name, point_number, point AS x, bandwidth,
    avg(exp(-0.5 * pow((point - archive.x) / bandwidth, 2)) / bandwidth) / sqrt(2 * pi()) AS density
FROM points JOIN archive USING (dataset_name) GROUP BY ALL"""

DATASET_PREVIEW = f"""
WITH {_ARCHIVE_CTE}, {_GRAPH_CTES}
SELECT dataset_name, row_number() OVER (PARTITION BY dataset_name ORDER BY row_id)::INT AS place,
    row_id, input_smiles AS smiles, x AS label, graph_data IS NOT NULL AS is_valid,
    graph_data[:200] AS graph_start
FROM archive LEFT JOIN graph_documents d ON d.smiles = input_smiles QUALIFY place <= 6"""

COMPARE_DATASET_GENERATIONS = f"""
WITH {_ARCHIVE_CTE}, {CURATION_CTES}, {GRAPH_CTES},
earlier AS (
    SELECT input_smiles AS smiles, count(*) AS n, avg(x) AS old_label FROM archive
    WHERE dataset_name = 'all_graph' AND input_smiles IS NOT NULL AND x IS NOT NULL GROUP BY ALL),
later AS (
    SELECT smiles, count(*) AS n, avg(label) AS new_label
    FROM curated JOIN readable ON smiles = canonical_smiles GROUP BY ALL)
SELECT smiles,
    CASE WHEN later.n IS NULL THEN 'old_only' WHEN earlier.n IS NULL THEN 'new_only' ELSE 'both' END
        AS presence,
    coalesce(earlier.n, 0) AS old_rows, coalesce(later.n, 0) AS new_rows, old_label, new_label
FROM earlier FULL JOIN later USING (smiles)"""

UPGRADE_ARCHIVED_DATASETS = f"""
WITH {_ARCHIVE_CTE}, {_GRAPH_CTES}
SELECT row_id, dataset_name, smiles AS canonical_smiles, x AS target, graph_data
FROM archive JOIN graph_documents ON smiles = input_smiles WHERE x IS NOT NULL"""
