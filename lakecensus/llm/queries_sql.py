"""Brute-force DuckDB versions of the queries expressible in SQL. They assume unique ids."""

import string

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_ngrams_sql(
    table: str, id_column: str, word_pattern: str, ngram_size: int
) -> str:
    """Build SQL for the n-gram (``run``) at each word position (``place``), plus ``n_words``."""
    lowercase_sql = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"""
    SELECT {id_column}, n_words, place,
           list(word) OVER (PARTITION BY {id_column} ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS run
    FROM (
        SELECT {id_column}, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM (SELECT {id_column}, regexp_extract_all({lowercase_sql}, '{word_pattern}') AS words FROM {table})
    )"""


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
WINDOW copies AS (PARTITION BY content)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_word_ngrams_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN, 5)})
    WHERE len(run) = least(n_words, 5)
),
members AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM members AS a JOIN members AS b USING (shingle)
    WHERE a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 4 * count(*) >= 3 * (a.size + b.size - count(*))
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON other = links.doc_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(partners, 0) AS n_links
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS partners FROM links GROUP BY doc_id) USING (doc_id)
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH windows AS MATERIALIZED (
    SELECT DISTINCT item_id, len(run) AS length, array_to_string(run, ' ') AS passage
    FROM ({_word_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC_PATTERN, 10)})
    WHERE len(run) = least(n_words, 10)
),
runs AS MATERIALIZED ({_word_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_PATTERN, 10)}),
passages AS (
    SELECT doc_id, place, array_to_string(run[1:length], ' ') AS passage
    FROM runs JOIN (SELECT DISTINCT length FROM windows) ON length <= len(run)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + length)) AS word
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hit IS NOT NULL AS contaminated
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM runs) USING (doc_id)
LEFT JOIN hits USING (doc_id)
"""
