"""DuckDB reference SQL for the graph queries, using one row per SMILES token."""

from assayframe.functions.smiles import ELEMENTS
from assayframe.queries.inputs_sql import CURATION_CTES


def graph_ctes(smiles_query: str) -> str:
    """Build the `readable`, `atoms`, `bonds` and `graph_documents` CTEs from a query's `smiles` column."""
    return rf"""
    tokens AS (
        SELECT smiles, unnest(written) AS token, generate_subscripts(written, 1) AS place
        FROM (SELECT smiles, regexp_extract_all(smiles, '(?s)\[[^\]]*\]|Cl|Br|%\d\d|.') AS written
              FROM (SELECT DISTINCT smiles FROM ({smiles_query})))),
    bracketed AS (
        SELECT *,
            regexp_extract(token, '^\[\d*([A-Z][a-z]?|se|as|[bcnops])@?@?(H\d?)?([+-]\d?)?\]$',
                           ['symbol', 'hs', 'charge']) AS part
        FROM tokens),
    classified AS (
        SELECT *,
            if(regexp_full_match(token, 'Cl|Br|[BCNOPSFIbcnops]'), token, part.symbol) AS spelled,
            upper(spelled[1]) || spelled[2:] AS symbol,
            list_position({ELEMENTS}, symbol) AS atomic_num,
            CASE WHEN atomic_num > 0 THEN 'atom'
                 WHEN regexp_full_match(token, '\d|%\d\d') THEN 'ring'
                 WHEN token IN ('-', '=', '#', ':', '/', '\') THEN 'sign'
                 WHEN token IN ('(', ')', '.') THEN token ELSE 'junk' END AS kind
        FROM bracketed),
    placed AS (
        SELECT *, lag(kind, 1, '') OVER text AS kind_1, lag(kind, 2, '') OVER text AS kind_2,
            lead(kind) OVER text IS NULL AS is_last,
            lag(if(kind = 'sign', token, NULL)) OVER text AS sign,
            (count(*) FILTER (kind = 'atom') OVER text - 1)::INT AS idx,
            sum((kind = '(')::INT - (kind = ')')::INT) OVER text AS depth
        FROM classified WINDOW text AS (PARTITION BY smiles ORDER BY place)),
    carried AS (
        SELECT *, max(if(kind = 'atom', idx, NULL))
            OVER (PARTITION BY smiles, depth - (kind = '(')::INT ORDER BY place) AS carrier
        FROM placed WHERE kind <> 'sign'),
    links AS (
        SELECT smiles, lag(carrier) OVER (PARTITION BY smiles ORDER BY place) AS source,
            idx AS target, sign
        FROM carried QUALIFY kind = 'atom' AND kind_1 NOT IN ('', '.')
        UNION ALL
        SELECT smiles, lag(idx) OVER ring, idx, coalesce(lag(sign) OVER ring, sign)
        FROM placed WHERE kind = 'ring'
        WINDOW ring AS (PARTITION BY smiles, TRY_CAST(ltrim(token, '%') AS INT) ORDER BY place)
        QUALIFY row_number() OVER ring % 2 = 0),
    readable AS (
        SELECT smiles FROM placed GROUP BY smiles
        HAVING bool_and(depth >= 0 AND (NOT is_last OR depth = 0 AND kind IN ('atom', 'ring', ')'))
            AND CASE kind WHEN 'junk' THEN false WHEN 'atom' THEN true
                WHEN 'ring' THEN if(kind_1 = 'sign', kind_2, kind_1) IN ('atom', 'ring')
                WHEN 'sign' THEN kind_1 IN ('atom', 'ring', '(', ')')
                ELSE kind_1 IN ('atom', 'ring', ')') END)
        EXCEPT SELECT smiles FROM placed WHERE kind = 'ring'
            GROUP BY smiles, TRY_CAST(ltrim(token, '%') AS INT) HAVING count(*) % 2 = 1
        EXCEPT SELECT smiles FROM links
            GROUP BY smiles, source, target HAVING count(*) > 1 OR source = target),
    atoms AS (
        SELECT smiles, idx, atomic_num, symbol,
            coalesce(TRY_CAST(rpad(nullif(part.charge, ''), 2, '1') AS INT), 0) AS formal_charge,
            coalesce(TRY_CAST(rpad(nullif(part.hs, ''), 2, '1')[2] AS INT), 0) AS num_explicit_hs,
            spelled <> symbol AS is_aromatic
        FROM placed JOIN readable USING (smiles) WHERE kind = 'atom'),
    bonds AS (
        SELECT links.smiles, source, target,
            CASE coalesce(sign, if(a.is_aromatic AND b.is_aromatic, ':', '-'))
                WHEN '=' THEN 'DOUBLE' WHEN '#' THEN 'TRIPLE' WHEN ':' THEN 'AROMATIC'
                ELSE 'SINGLE' END AS bond_type
        FROM links
        JOIN atoms a ON a.smiles = links.smiles AND a.idx = source
        JOIN atoms b ON b.smiles = links.smiles AND b.idx = target),
    graph_documents AS (
        SELECT smiles, atom_list, coalesce(found, []) AS bond_list,
            to_json(struct_pack(atoms := atom_list, bonds := bond_list))::TEXT AS graph_data
        FROM (SELECT smiles, list(struct_pack(idx, atomic_num, symbol, formal_charge,
                  num_explicit_hs, is_aromatic) ORDER BY idx) AS atom_list
              FROM atoms GROUP BY smiles)
        LEFT JOIN (SELECT smiles,
                       list(struct_pack(source, target, bond_type) ORDER BY source, target) AS found
                   FROM bonds GROUP BY smiles) USING (smiles))"""


GRAPH_CTES = graph_ctes("SELECT canonical_smiles AS smiles FROM compound_structures")

STRUCTURE_AUDIT = f"""
WITH {GRAPH_CTES}
SELECT molregno, CASE WHEN smiles IS NOT NULL THEN 'valid'
    WHEN coalesce(canonical_smiles, '') = '' THEN 'missing' ELSE 'invalid' END AS status
FROM compound_structures LEFT JOIN readable ON smiles = canonical_smiles"""

MOLECULE_ATOMS = f"""
WITH {GRAPH_CTES}
SELECT molregno, atoms.* EXCLUDE (smiles)
FROM compound_structures JOIN atoms ON smiles = canonical_smiles"""

MOLECULE_BONDS = f"""
WITH {GRAPH_CTES}
SELECT molregno, source, target, bond_type
FROM compound_structures JOIN bonds ON smiles = canonical_smiles"""

MOLECULE_GRAPH_JSON = f"""
WITH {GRAPH_CTES}
SELECT canonical_smiles, graph_data, count(*) AS molecule_count
FROM compound_structures JOIN graph_documents ON smiles = canonical_smiles GROUP BY ALL"""

GRAPH_ARRAYS = f"""
WITH {GRAPH_CTES}
SELECT molregno, [a.atomic_num FOR a IN atom_list] AS atom_features,
    [b.source FOR b IN bond_list] AS edge_src, [b.target FOR b IN bond_list] AS edge_dst
FROM compound_structures JOIN graph_documents ON smiles = canonical_smiles"""

GRAPH_FRAGMENTS = f"""
WITH RECURSIVE {GRAPH_CTES},
arcs AS MATERIALIZED (
    SELECT smiles, unnest([source, target]) AS idx, unnest([target, source]) AS neighbour
    FROM bonds),
reached(smiles, origin, idx) AS (
    SELECT smiles, idx, idx FROM placed JOIN readable USING (smiles) WHERE kind_1 IN ('', '.')
    UNION SELECT smiles, origin, neighbour FROM reached JOIN arcs USING (smiles, idx)),
pieces AS (
    SELECT smiles, first_atom, count(DISTINCT idx)::INT AS atom_count,
        (count(neighbour) // 2)::INT AS bond_count
    FROM (SELECT smiles, idx, min(origin) AS first_atom FROM reached GROUP BY ALL)
    LEFT JOIN arcs USING (smiles, idx) GROUP BY ALL)
SELECT molregno, first_atom, atom_count, bond_count,
    row_number() OVER (PARTITION BY molregno ORDER BY atom_count DESC, first_atom) = 1 AS is_largest
FROM compound_structures JOIN pieces ON smiles = canonical_smiles"""

GRAPH_REJECTS = f"""
WITH {CURATION_CTES}, {GRAPH_CTES}
SELECT activity_id, organism, target_name, registry_id, canonical_smiles, label,
    if(canonical_smiles <> '', 'invalid', 'missing') AS status
FROM curated ANTI JOIN readable ON smiles = canonical_smiles"""

ALL_STRUCTURES = """
    SELECT 'compound_structures' AS origin, molregno, canonical_smiles AS smiles
    FROM compound_structures
    UNION ALL SELECT 'deposited_structures', molregno, smiles FROM deposited_structures"""

ATOM_VALENCES = f"""
WITH {graph_ctes(ALL_STRUCTURES)},
allowed AS (
    SELECT list_position({ELEMENTS}, unnest(symbols)) AS element, valences
    FROM (VALUES (['H', 'F', 'Cl', 'Br'], [1]), (['O'], [2]), (['B', 'N', 'Al'], [3]),
                 (['C', 'Si', 'Ge'], [4]), (['P', 'As', 'Sb'], [3, 5]),
                 (['S', 'Se', 'Te'], [2, 4, 6]), (['I'], [1, 3, 5])) listed(symbols, valences)),
bonded AS (
    SELECT smiles, idx, bool_or(bond_type = 'AROMATIC') AS has_aromatic_bond,
        sum(CASE bond_type WHEN 'DOUBLE' THEN 2 WHEN 'TRIPLE' THEN 3 ELSE 1 END) AS orders
    FROM (SELECT smiles, unnest([source, target]) AS idx, bond_type FROM bonds) GROUP BY ALL),
judged AS (
    SELECT smiles, idx, token, (num_explicit_hs + coalesce(orders, 0))::INT AS valence,
        if(own.element IS NULL, [valence], coalesce(ion.valences, [0])) AS choices,
        is_aromatic OR coalesce(has_aromatic_bond, false) AS written_aromatic
    FROM atoms
    JOIN (SELECT smiles, idx, token FROM placed WHERE kind = 'atom') USING (smiles, idx)
    LEFT JOIN bonded USING (smiles, idx)
    LEFT JOIN allowed own ON own.element = atomic_num
    LEFT JOIN allowed ion ON ion.element = atomic_num - formal_charge)
SELECT origin, molregno, idx, valence, spare,
    coalesce(spare, 0) > 0 AND written_aromatic AS needs_double,
    if(token LIKE '[%', 0, coalesce(spare, 0) - needs_double::INT) AS implied_hs
FROM ({ALL_STRUCTURES})
JOIN (SELECT *, list_min([v FOR v IN choices IF v >= valence]) - valence AS spare FROM judged)
USING (smiles)"""
