"""DuckDB CTEs for the intermediate tables shared by the reference queries.

These define their own constants and use different algorithms from the Spark code, so a bug in
either implementation shows up as a result mismatch.
"""

KEYS = "standard_inchi_key, target_name, organism, standard_type, bao_format"
DESCRIPTORS = "mw_freebase, alogp, hba, hbd, psa, rtb, num_ro5_violations"
SCOPES = "['all', 'human', 'all_egfr', 'human_egfr']"
MEASURE_TYPES = "('IC50', 'Ki', 'Kd', 'EC50', 'AC50', 'GI50')"
RULES = "validity descriptors type assay relation value unit duplicate label".split()

# Summary statistics for a column named `x`.
SUMMARY = """
    avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum"""


def cells(source: str, columns: str, data_type: str, id_columns: str = "") -> str:
    """Build a subquery that unpivots `columns` into `column_name`, `position` and `x`, keeping nulls."""
    names = [name.strip() for name in columns.split(",")]
    cast_exprs = ", ".join(f"{name}::{data_type}" for name in names)
    return f"""(
        SELECT unnest({names}) AS column_name, unnest(range({len(names)})) AS position,
               unnest([{cast_exprs}]) AS x, {id_columns}
        FROM {source})"""


def converted(source: str) -> str:
    """Build a subquery that adds `units_norm`, `value_molar` and `label` to measurements."""
    return rf"""(
        SELECT *,
            lower(regexp_replace(standard_units, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
                AS units_norm,
            CASE WHEN isfinite(standard_value) THEN standard_value END * CASE
                WHEN units_norm = 'nm' THEN 1e-9
                WHEN units_norm IN ('um', 'µm', 'microm') THEN 1e-6
                WHEN units_norm = 'pm' THEN 1e-12
                WHEN units_norm = 'mm' THEN 1e-3
                WHEN units_norm = 'm' THEN 1e0
                WHEN standard_units IS NULL AND standard_value > 100 THEN 1e-9
                WHEN standard_units IS NULL AND standard_value <= 1e-1 THEN 1e0
            END AS value_molar,
            coalesce(potency_value::DOUBLE, 0 - log10(if(value_molar > 0, value_molar, NULL)))
                AS label
        FROM {source})"""


def flat_view_cte(activities: str = "activities", name: str = "flat") -> str:
    """Build a CTE with the 27 flat view columns, followed by `tid` and `molregno`."""
    return f"""
    {name} AS (
        SELECT activity_id, assay_id, standard_type,
            CASE WHEN isfinite(standard_value) THEN standard_value END AS standard_value,
            standard_units, standard_relation, potency_value::DOUBLE AS potency_value,
            data_validity_comment, activity_comment, potential_duplicate, bao_endpoint, assay_type,
            bao_format, confidence_score, pref_name AS target_name, component_sequences.organism,
            registry_id, max_phase::DOUBLE AS max_phase, standard_inchi_key, canonical_smiles,
            mw_freebase::DOUBLE AS mw_freebase, alogp::DOUBLE AS alogp, hba, hbd,
            psa::DOUBLE AS psa, rtb, num_ro5_violations, tid, molregno
        FROM {activities}
        JOIN assays USING (assay_id)
        JOIN target_dictionary USING (tid)
        JOIN molecule_dictionary USING (molregno)
        JOIN compound_structures USING (molregno)
        LEFT JOIN compound_properties USING (molregno)
        LEFT JOIN target_components USING (tid)
        LEFT JOIN component_sequences USING (component_id))"""


def curation(source: str, order_by: str = "activity_id", prefix: str = "") -> str:
    """Build the `judged`, `clean`, `replicates` and `curated` CTEs from flat rows with a `scope`."""
    carried_columns = f"""activity_id, assay_id, registry_id, canonical_smiles, standard_value, value_molar,
        activity_comment, confidence_score, max_phase, {DESCRIPTORS}"""
    first_non_null_exprs = ", ".join(
        f"first({name} ORDER BY {order_by}) FILTER ({name} IS NOT NULL) AS {name}"
        for name in map(str.strip, carried_columns.split(","))
    )
    coalesced_keys = ", ".join(
        f"coalesce({key}, 'Unknown') AS {key}" for key in KEYS.split(", ")
    )
    return f"""
    {prefix}judged AS (
        SELECT *, [
            coalesce(data_validity_comment, '') IN (
                'Outside typical range', 'Potential transcription error',
                'Potential missing data', 'Potential author error'),
            alogp + hba + hbd + psa + rtb + num_ro5_violations IS NULL,
            coalesce(standard_type, '') NOT IN {MEASURE_TYPES},
            coalesce(assay_type, '') NOT IN ('B', 'F'),
            standard_relation IS DISTINCT FROM '=',
            standard_value IS NULL,
            value_molar IS NULL,
            potential_duplicate IS DISTINCT FROM 0,
            label IS NULL] AS fails,
            coalesce(list_position(fails, true), 10) - 1 AS rules_passed
        FROM {converted(source)}),
    {prefix}clean AS (SELECT * REPLACE ({coalesced_keys}) FROM {prefix}judged WHERE rules_passed = 9),
    {prefix}replicates AS (
        SELECT scope, {KEYS}, count(*) AS row_count, avg(label) AS mean_label,
            if(stddev_samp(label) < 1e-6, 0, stddev_samp(label)) AS sd_label,
            coalesce(stddev_samp(label) > 1 + 1e-9, false) AS is_conflict, {first_non_null_exprs}
        FROM {prefix}clean GROUP BY scope, {KEYS}),
    {prefix}curated AS (
        SELECT *, mean_label AS label FROM {prefix}replicates WHERE NOT is_conflict)"""


CURATION_CTES = (
    f"""{flat_view_cte()}, {curation("(SELECT *, 'all' AS scope FROM flat)")}"""
)

SCOPED_CURATION_CTES = f"""{flat_view_cte()},
    scoped_targets AS (
        SELECT tid, scope FROM (SELECT *, unnest({SCOPES}) AS scope FROM target_dictionary)
        WHERE (scope NOT LIKE 'human%' OR organism = 'Homo sapiens')
          AND (scope NOT LIKE '%egfr'
               OR regexp_matches(pref_name, '(?i)EGFR|Epidermal growth factor receptor'))),
    {curation("flat JOIN scoped_targets USING (tid)")}"""

_DUMP_FIELDS = """
    activity_id BIGINT, assay_id BIGINT, registry_id TEXT, standard_inchi_key TEXT,
    canonical_smiles TEXT, standard_type TEXT, standard_value DOUBLE, standard_units TEXT,
    standard_relation TEXT, potency_value DOUBLE, data_validity_comment TEXT,
    activity_comment TEXT, potential_duplicate INT, bao_endpoint TEXT, mw_freebase DOUBLE,
    alogp DOUBLE, hba INT, hbd INT, psa DOUBLE, rtb INT, num_ro5_violations INT, max_phase DOUBLE,
    target_name TEXT, organism TEXT, assay_type TEXT, bao_format TEXT, confidence_score INT"""
DUMP_TYPES = dict(field.split() for field in _DUMP_FIELDS.split(","))


def _cast_field_expr(position: int, name: str) -> str:
    field_expr = f"fields[{position}]"
    data_type = DUMP_TYPES[name]
    if data_type == "TEXT":
        return f"{field_expr} AS {name}"
    pattern = r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?" if data_type == "DOUBLE" else r"\d+"
    cast_expr = f"TRY_CAST({field_expr} AS {data_type})"
    is_number = f"regexp_full_match({field_expr}, ' *[+-]?{pattern} *') AND isfinite({cast_expr}::DOUBLE)"
    return f"if({is_number}, {cast_expr}, NULL) AS {name}"


DUMP_CTES = rf"""
    records AS (
        SELECT record_id, csv_text = '{",".join(DUMP_TYPES)}' AS is_header,
            regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS written,
            len(written) = 27 AND array_to_string(written, ',') = csv_text AS is_well_formed,
            [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN written] AS fields
        FROM dump_records),
    dump AS (
        SELECT record_id, {", ".join(_cast_field_expr(*field) for field in enumerate(DUMP_TYPES, 1))}
        FROM records WHERE is_well_formed AND activity_id IS NOT NULL),
    {curation("(SELECT *, 'all' AS scope FROM dump)", "activity_id, record_id", "dump_")}"""


def histogram_ctes(source: str, num_bins: int) -> str:
    """Build the `bins` CTE with one histogram per `name`. `source` must have a non-null `x` column."""
    return f"""
    ranges AS (
        SELECT name, if(min(x) = max(x), min(x) - 0.5, min(x)) AS low,
            if(min(x) = max(x), 1, max(x) - min(x)) / {num_bins} AS width, avg(x) AS mean_label
        FROM {source} GROUP BY name),
    binned AS (
        SELECT name, x, least(floor((x - low) / width + 1e-9), {num_bins - 1}) AS bin_number
        FROM {source} JOIN ranges USING (name)),
    bins AS (
        SELECT name, bin_number, low + bin_number * width AS bin_start,
            low + (bin_number + 1) * width AS bin_end, count(x) AS row_count, mean_label
        FROM (SELECT *, unnest(range({num_bins}))::INT AS bin_number FROM ranges)
        LEFT JOIN (SELECT name, x, bin_number::INT AS bin_number FROM binned)
            USING (name, bin_number)
        GROUP BY ALL)"""
