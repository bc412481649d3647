"""DuckDB reference SQL for the feature queries, excluding the boosted models."""

from assayframe.queries.inputs_sql import (
    CURATION_CTES,
    DESCRIPTORS,
    DUMP_CTES,
    KEYS,
    SCOPED_CURATION_CTES,
    SCOPES,
    cells,
)

CANDIDATE_COLUMNS = f"assay_id, confidence_score, max_phase, {DESCRIPTORS}, value_molar"
_CORRELATION_COLUMNS = (
    f"standard_value, label, {DESCRIPTORS}, max_phase, confidence_score, value_molar"
)
_SCALED_COLUMNS = ("mw_freebase", "alogp", "hbd", "rtb")


def _correlation_subquery(source: str) -> str:
    return f"""(
        SELECT scope, a.column_name AS column_a, b.column_name AS column_b,
            a.position AS position_a, b.position AS position_b, count(a.x + b.x) AS pair_count,
            CASE WHEN count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1
                 THEN if(abs(corr(a.x, b.x)) < 1e-9, 0, corr(a.x, b.x)) END AS r
        FROM {source} a JOIN {source} b USING (scope, {KEYS})
        WHERE a.position < b.position GROUP BY ALL)"""


def feature_fit_ctes(
    source: str = "curated", candidates: str = CANDIDATE_COLUMNS
) -> str:
    """Build the per-scope `pruned`, `moments`, `top_organisms`, `encoded` and `indicators` CTEs."""
    moment_exprs = ", ".join(
        f"""avg({c}) AS {c}_mean, count(DISTINCT {c}) > 1 AS {c}_varies,
        stddev_samp({c}) AS {c}_sample, stddev_pop({c}) AS {c}_population"""
        for c in _SCALED_COLUMNS
    )
    return f"""
    strong AS MATERIALIZED (
        SELECT scope, r,
            row_number() OVER (PARTITION BY scope ORDER BY position_a, position_b) AS turn,
            column_a IN ('mw_freebase', 'alogp', 'hba', 'hbd') AS protects_a,
            column_b IN ('mw_freebase', 'alogp', 'hba', 'hbd') AS protects_b,
            if(protects_b > protects_a, column_a, column_b) AS loser,
            if(protects_b > protects_a, column_b, column_a) AS winner
        FROM {_correlation_subquery(cells(source, candidates, "DOUBLE", f"scope, {KEYS}"))}
        WHERE abs(r) > 0.75),
    visits(scope, turn, dropped) AS (
        SELECT DISTINCT scope, 1::BIGINT, []::TEXT[] FROM strong
        UNION ALL
        SELECT scope, turn + 1,
            if(protects_a = protects_b AND winner IN dropped, dropped, list_append(dropped, loser))
        FROM visits JOIN strong USING (scope, turn)),
    pruned AS (
        SELECT scope, loser AS column_name, winner AS dropped_for, r
        FROM visits JOIN strong USING (scope, turn)
        WHERE loser NOT IN dropped AND (protects_a <> protects_b OR winner NOT IN dropped)),
    moments AS (SELECT scope, {moment_exprs} FROM {source} GROUP BY scope),
    top_organisms AS (
        SELECT scope, organism, count(*) AS row_count,
            row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, organism)::INT
                AS organism_rank,
            if(organism_rank <= 5, organism, 'Other') AS organism_group
        FROM {source} GROUP BY scope, organism),
    encoded AS (
        SELECT {source}.*, 'type_' || standard_type AS type_column,
            'bao_' || bao_format AS bao_column, 'org_' || organism_group AS org_column
        FROM {source} JOIN top_organisms USING (scope, organism)),
    indicators AS (
        SELECT DISTINCT scope, position AS family, x AS indicator
        FROM {cells("encoded", "type_column, bao_column, org_column", "TEXT", "scope")})"""


def z_score_expr(name: str, stddev_type: str = "sample") -> str:
    """Build a descriptor's z-score expression from `moments`. Unscaled descriptors pass through."""
    if name not in _SCALED_COLUMNS:
        return name
    fallback = "0e0" if stddev_type == "sample" else f"abs({name}) * 0e0"
    z_score = f"({name} - {name}_mean) / {name}_{stddev_type}"
    return f"CASE WHEN NOT coalesce({name}_varies, false) THEN {fallback} ELSE {snap_to_zero(z_score)} END"


def snap_to_zero(expr: str) -> str:
    """Wrap a SQL expression so that floating-point noise near zero becomes exactly 0."""
    return f"if(abs({expr}) < 1e-9, 0, {expr})"


def features(stddev_type: str = "sample") -> str:
    """Build the feature select list for `encoded JOIN moments`.

    Includes the seven descriptors (null if pruned) and the names of the active one-hot columns.
    """
    descriptor_exprs = ", ".join(
        f"""if(scope IN (SELECT scope FROM pruned WHERE column_name = '{name}'), NULL,
            {z_score_expr(name, stddev_type)}) AS {name}"""
        for name in DESCRIPTORS.split(", ")
    )
    return f"{descriptor_exprs}, type_column, bao_column, org_column"


_Z_SCORES = ", ".join(f"{z_score_expr(name)} AS {name}" for name in _SCALED_COLUMNS)
# Add a placeholder row with null numeric values so an empty table still yields every column pair.
_PADDED_CURATED = f"""(FROM curated UNION ALL BY NAME
    FROM (VALUES ('all', '', '', '', '', '')) blank(scope, {KEYS}))"""
_CORRELATION_CELLS = cells(
    _PADDED_CURATED, _CORRELATION_COLUMNS, "DOUBLE", f"scope, {KEYS}"
)

CORRELATION_MATRIX = f"""
WITH {CURATION_CTES} SELECT column_a, column_b, pair_count, r FROM {_correlation_subquery(_CORRELATION_CELLS)}"""

ENCODED_CORRELATION_MATRIX = f"""
WITH RECURSIVE {CURATION_CTES}, {feature_fit_ctes()},
encoded_cells AS (
    SELECT scope, {KEYS}, column_name, column_name AS position, x
    FROM {_CORRELATION_CELLS} ANTI JOIN pruned USING (column_name)
    UNION ALL
    SELECT scope, {KEYS}, indicator, indicator,
        (indicator IN (type_column, bao_column, org_column))::DOUBLE
    FROM encoded JOIN indicators USING (scope))
SELECT column_a, column_b, pair_count, r FROM {_correlation_subquery("encoded_cells")}"""

PRUNE_CORRELATED = f"""
WITH RECURSIVE {SCOPED_CURATION_CTES}, {feature_fit_ctes()}
SELECT scope, column_name, r IS NOT NULL AS is_dropped, dropped_for, r
FROM (SELECT scope, unnest({CANDIDATE_COLUMNS.split(", ")}) AS column_name
      FROM (SELECT unnest({SCOPES}) AS scope))
LEFT JOIN pruned USING (scope, column_name)"""

STANDARDIZE_DESCRIPTORS = f"""
WITH RECURSIVE {CURATION_CTES}, {feature_fit_ctes()}
SELECT activity_id, organism, {_Z_SCORES} FROM curated JOIN moments USING (scope)"""

STANDARDIZE_POPULATION = f"""
WITH RECURSIVE {CURATION_CTES}, {feature_fit_ctes()}
SELECT activity_id, organism, {", ".join(z_score_expr(c, "population") + " AS " + c for c in _SCALED_COLUMNS)}
FROM curated JOIN moments USING (scope)"""

ORGANISM_GROUPS = f"WITH RECURSIVE {SCOPED_CURATION_CTES}, {feature_fit_ctes()} SELECT * FROM top_organisms"

ONE_HOT_ENCODE = f"""
WITH RECURSIVE {CURATION_CTES}, {feature_fit_ctes()}
SELECT activity_id, organism, type_column, bao_column, org_column,
    string_agg((indicator IN (type_column, bao_column, org_column))::INT, ''
               ORDER BY family, indicator) AS bits
FROM encoded JOIN indicators USING (scope) GROUP BY ALL"""

APPLY_FITTED_FEATURES = f"""
WITH RECURSIVE {CURATION_CTES}, {DUMP_CTES}, {feature_fit_ctes()}
SELECT {KEYS}, {_Z_SCORES},
    (SELECT indicator FROM indicators WHERE indicator = 'type_' || standard_type) AS type_column,
    (SELECT indicator FROM indicators WHERE indicator = 'bao_' || bao_format) AS bao_column,
    (SELECT indicator FROM indicators WHERE indicator = 'org_' || coalesce(organism_group, 'Other'))
        AS org_column
FROM dump_curated LEFT JOIN moments USING (scope) LEFT JOIN top_organisms USING (scope, organism)"""

IMPUTE_MODEL_INPUTS = f"""
WITH {DUMP_CTES}
SELECT record_id, coalesce(mw_freebase, 0e0) AS mw_freebase, coalesce(alogp, 0e0) AS alogp,
    coalesce(hbd, 0e0) AS hbd, coalesce(rtb, 0e0) AS rtb,
    coalesce(num_ro5_violations, 0e0) AS num_ro5_violations,
    coalesce(potency_value, avg(potency_value) OVER ()) AS label,
    potency_value IS NULL AND label IS NOT NULL AS label_imputed
FROM dump"""
