"""DuckDB reference queries for the plans in ``rules``."""

from lakecensus.plans.shared_sql import (
    ATTRIBUTE,
    CURRENT_FIELDS,
    EMAIL,
    FIELD_FLAG,
    IS_ASSESSED,
    IS_CONTAINER,
    PARENTS,
    PHONE,
    PREFIXES,
    SOURCE_ELEMENT,
    SUFFIXES,
    is_personal,
    path_flag,
)

# Current assessed fields with the lowercased path and ``tail``, its last segment including the dot.
_ASSESSED_FIELDS = f"""{CURRENT_FIELDS},
assessed AS (
    SELECT *, lower(field_path) AS lowered, regexp_extract(lowered, '[.][^.]*$') AS tail
    FROM current_fields
    WHERE {IS_ASSESSED}
)"""

# Keyword rule predicate using the list columns ``prefixes``, ``suffixes`` and ``parents``.
_PERSONAL_BY_LISTS = """(
    len([k FOR k IN prefixes IF contains(lowered, k)]) > 0
        AND len([k FOR k IN suffixes IF contains(lowered, k)]) > 0
    OR len([k FOR k IN parents IF instr(lowered, k) BETWEEN 1 AND len(lowered) - len(tail)]) > 0
        AND len([k FOR k IN suffixes IF contains(tail, k)]) > 0)"""

PII_CLASSIFY = f"""
SELECT DISTINCT record_id, {SOURCE_ELEMENT} AS source_element, {ATTRIBUTE} AS attribute,
       {FIELD_FLAG} AS personal_data
FROM field_catalog
"""


def _matched_keywords_sql(keywords: str, column: str) -> str:
    matches = f"[k FOR k IN string_split('{keywords}', '|') IF contains({column}, k)]"
    return f"coalesce(array_to_string(list_sort({matches}), ','), '')"


PII_RULE_EVIDENCE = f"""
WITH parts AS (
    SELECT DISTINCT field_path, lower(field_path) AS lowered,
           regexp_extract(lowered, '(?s)^.*[.]') AS head,
           regexp_extract(lowered, '[.][^.]*$') AS tail
    FROM field_catalog
    WHERE {IS_ASSESSED}
)
SELECT field_path,
       {_matched_keywords_sql(PREFIXES, "lowered")} AS prefixes,
       {_matched_keywords_sql(SUFFIXES, "lowered")} AS suffixes,
       {_matched_keywords_sql(PARENTS, "head")} AS parents,
       {_matched_keywords_sql(SUFFIXES, "tail")} AS leaf_suffixes,
       prefixes <> '' AND suffixes <> '' AS by_pair,
       parents <> '' AND leaf_suffixes <> '' AS by_parent,
       {path_flag()} AS personal_data
FROM parts
"""

KEYWORD_LISTS = """
WITH lists AS (
    SELECT set_name, unnest(['prefix', 'suffix', 'parent']) AS list_kind,
           unnest([prfx_set, sfx_set, par_att_set]) AS items
    FROM keyword_sets
),
keywords AS (
    SELECT set_name, list_kind, lower(trim(item, ' ')) AS keyword, count(*)::INTEGER AS mentions,
           bool_or(item <> lower(trim(item, ' '))) AS was_cleaned
    FROM (SELECT *, unnest(string_split(items, ',')) AS item FROM lists)
    WHERE keyword <> ''
    GROUP BY set_name, list_kind, keyword
)
SELECT *,
       (SELECT count(DISTINCT field_path) FROM field_catalog
        WHERE contains(lower(field_path), keyword)) AS matching_paths
FROM keywords
"""


def _parse_keywords_sql(column: str) -> str:
    items = f"string_split(coalesce({column}, ''), ',')"
    return f"[lower(trim(item, ' ')) FOR item IN {items} IF trim(item, ' ') <> '']"


CATALOG_RECLASSIFY = f"""
WITH {_ASSESSED_FIELDS},
proposals AS (
    SELECT list({{set_name: set_name, prefixes: {_parse_keywords_sql("prfx_set")},
                 suffixes: {_parse_keywords_sql("sfx_set")}, parents: {_parse_keywords_sql("par_att_set")}}})
    FROM keyword_sets
),
trials AS (SELECT *, unnest((FROM proposals), max_depth := 2) FROM assessed)
SELECT set_name, dataset_id, field_path, data_type,
       {path_flag()} AS old_flag, if({_PERSONAL_BY_LISTS}, 'Y', 'N') AS new_flag
FROM trials
WHERE old_flag <> new_flag
"""


def _exclude_keyword_sql(keywords: str, kind: str) -> str:
    return f"[k FOR k IN string_split('{keywords}', '|') IF k <> keyword OR list_kind <> '{kind}']"


KEYWORD_IMPACT = f"""
WITH {_ASSESSED_FIELDS},
keywords AS (
    SELECT 'prefix' AS list_kind, unnest(string_split('{PREFIXES}', '|')) AS keyword
    UNION ALL SELECT 'suffix', unnest(string_split('{SUFFIXES}', '|'))
    UNION ALL SELECT 'parent', unnest(string_split('{PARENTS}', '|'))
),
reduced AS (
    SELECT *, {_exclude_keyword_sql(PREFIXES, "prefix")} AS prefixes,
           {_exclude_keyword_sql(SUFFIXES, "suffix")} AS suffixes,
           {_exclude_keyword_sql(PARENTS, "parent")} AS parents
    FROM keywords
)
SELECT list_kind, keyword,
       count(field_path) AS hit_fields,
       count(*) FILTER ({is_personal()}) AS flagged_fields,
       count(*) FILTER ({is_personal()} AND NOT {_PERSONAL_BY_LISTS}) AS decisive_fields
FROM reduced LEFT JOIN assessed ON contains(lowered, keyword)
GROUP BY list_kind, keyword
"""

MIDWORD_FLAG_SUSPECTS = f"""
WITH {_ASSESSED_FIELDS},
flagged AS (
    SELECT field_path, count(DISTINCT dataset_id) AS datasets
    FROM assessed
    WHERE {is_personal()}
    GROUP BY field_path
),
word_starts AS (
    SELECT field_path, datasets, lower(field_path[i + 1:]) AS rest
    FROM (SELECT *, unnest(range(len(field_path))) AS i FROM flagged)
    WHERE i = 0 OR regexp_matches(field_path[i:i + 1], '^([^A-Za-z]|[a-z][A-Z])')
)
SELECT field_path, datasets
FROM word_starts
GROUP BY field_path, datasets
HAVING NOT (
    bool_or(regexp_matches(rest, '^({PREFIXES})'))
        AND bool_or(regexp_matches(rest, '^({SUFFIXES})'))
    OR bool_or(regexp_matches(rest, '^({PARENTS})') AND contains(rest, '.'))
        AND bool_or(regexp_matches(rest, '^({SUFFIXES})') AND NOT contains(rest, '.')))
"""

NEAR_MISS_ATTRIBUTES = f"""
WITH {_ASSESSED_FIELDS}
SELECT lower({ATTRIBUTE}) AS attribute,
       CASE WHEN regexp_matches(lowered, '(?s)({PARENTS}).*[.]') THEN 'parent_only'
            WHEN regexp_matches(lower({ATTRIBUTE}), '{SUFFIXES}') THEN 'suffix_only'
       END AS miss_kind,
       count(*) AS fields, count(DISTINCT dataset_id) AS datasets
FROM assessed
WHERE NOT {is_personal()} AND miss_kind IS NOT NULL
GROUP BY attribute, miss_kind
"""

UNASSESSED_PERSONAL_FIELDS = f"""
WITH {CURRENT_FIELDS}
SELECT dataset_id, field_path, data_type, source_system, modelled_path
FROM current_fields LEFT JOIN lake_datasets USING (dataset_id)
WHERE {is_personal()} AND NOT {IS_ASSESSED} AND NOT {IS_CONTAINER}
"""

UNFLAGGED_SAMPLE_LEAKS = f"""
WITH {CURRENT_FIELDS}
SELECT field_path, count(*) AS fields,
       count(*) FILTER (regexp_matches(sample_data, {EMAIL})) AS email_samples,
       count(*) FILTER (regexp_matches(sample_data, {PHONE})) AS phone_samples
FROM current_fields
WHERE NOT {is_personal()}
GROUP BY field_path
HAVING email_samples > 0 OR phone_samples > 0
"""
