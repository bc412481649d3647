"""Independent reference implementations of the deduplication queries in DuckDB SQL."""

EXACT_DEDUP = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM normalized
WINDOW same AS (PARTITION BY text)
"""

SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM numbered
), counted AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM counted
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
