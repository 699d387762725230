"""DuckDB reference queries for the ``catalog`` plans."""

from lakecensus.plans.shared_sql import (
    ASSESSED_LABELS,
    ATTRIBUTE,
    CURRENT_FIELDS,
    FIELD_FLAG,
    IS_ASSESSED,
    IS_CONTAINER,
    is_personal,
    path_flag,
)

EXPOSURE_ROLLUP = f"""
WITH {CURRENT_FIELDS},
flagged AS (SELECT *, {FIELD_FLAG} AS flag FROM current_fields)
SELECT CASE grouping(source_system, message_type)
           WHEN 0 THEN 'feed' WHEN 1 THEN 'system' ELSE 'lake' END AS grain,
       source_system, message_type,
       count(*) AS fields,
       count(*) FILTER (flag <> '-') AS assessed_fields,
       count(*) FILTER (flag = 'Y') AS personal_fields,
       count(DISTINCT dataset_id) AS datasets,
       count(DISTINCT dataset_id) FILTER (flag = 'Y') AS personal_datasets
FROM flagged LEFT JOIN lake_datasets USING (dataset_id)
GROUP BY ROLLUP (source_system, message_type)
"""

CONTAINER_ROLLUP = f"""
WITH {CURRENT_FIELDS},
containers AS (SELECT * FROM current_fields WHERE {IS_CONTAINER}),
leaves AS (SELECT *, {FIELD_FLAG} AS flag FROM current_fields WHERE NOT {IS_CONTAINER})
SELECT c.dataset_id, c.field_path, c.data_type,
       count(flag) AS leaves, count(*) FILTER (flag = 'Y') AS personal_leaves
FROM containers AS c
LEFT JOIN leaves AS l
    ON l.dataset_id = c.dataset_id AND starts_with(l.field_path || '.', c.field_path || '.')
GROUP BY c.dataset_id, c.field_path, c.data_type
"""

ID_KEY_PATH_COLLAPSE = f"""
WITH {CURRENT_FIELDS}
SELECT dataset_id,
       array_to_string(
           [if(regexp_matches(s, '[0-9]{{6}}'), '*', s) FOR s IN string_split(field_path, '.')], '.'
       ) AS path_pattern,
       data_type, count(*) AS paths, bool_or(regexp_matches(field_path, '[0-9]{{6}}')) AS collapsed
FROM current_fields
GROUP BY dataset_id, path_pattern, data_type
"""

_SCANS = """
scans AS (
    SELECT *, row_number() OVER in_order AS scan_no, lead(scanned_at) OVER in_order AS next_scan,
           count(*) OVER (PARTITION BY dataset_id) AS all_scans
    FROM (SELECT DISTINCT dataset_id, scanned_at FROM field_catalog)
    WINDOW in_order AS (PARTITION BY dataset_id ORDER BY scanned_at)
),
sightings AS (
    SELECT DISTINCT scans.*, field_path, data_type
    FROM field_catalog JOIN scans USING (dataset_id, scanned_at)
)"""

FIELD_HISTORY = f"""
WITH {_SCANS},
runs AS (
    SELECT *, scan_no - row_number() OVER (
               PARTITION BY dataset_id, field_path, data_type ORDER BY scan_no) AS run
    FROM sightings
)
SELECT dataset_id, field_path, data_type, min(scanned_at) AS valid_from,
       last(next_scan ORDER BY scan_no) AS valid_to, count(*)::INTEGER AS scans,
       {path_flag()} AS personal_data
FROM runs
GROUP BY dataset_id, field_path, data_type, run
"""

SCHEMA_DRIFT = f"""
WITH {_SCANS},
typed AS (
    SELECT dataset_id, field_path, all_scans - scan_no AS age,
           string_agg(data_type, '|' ORDER BY data_type) AS types,
           if(bool_or({IS_ASSESSED}), {path_flag()}, '-') AS flag
    FROM sightings
    WHERE all_scans > 1
    GROUP BY dataset_id, field_path, age
)
SELECT dataset_id, field_path,
       CASE WHEN earlier.types IS NULL THEN 'added'
            WHEN later.types IS NULL THEN 'removed' ELSE 'retyped' END AS change_kind,
       earlier.types AS old_types, later.types AS new_types,
       earlier.flag AS old_flag, later.flag AS new_flag
FROM (FROM typed WHERE age = 1) AS earlier
FULL JOIN (FROM typed WHERE age = 0) AS later USING (dataset_id, field_path)
WHERE earlier.types IS DISTINCT FROM later.types
"""

_NAMED_LEAVES = f"""{CURRENT_FIELDS},
named_leaves AS (
    SELECT *, {ATTRIBUTE} AS spelling, regexp_replace(lower(spelling), '[_ ]', '', 'g') AS term,
           count(*) OVER (PARTITION BY term, spelling) AS spelling_uses,
           count(*) OVER (PARTITION BY term, data_type) AS type_uses,
           count(*) OVER (PARTITION BY term) AS term_uses
    FROM current_fields
    WHERE NOT {IS_CONTAINER} AND term <> ''
)"""

ATTRIBUTE_DICTIONARY = f"""
WITH {_NAMED_LEAVES}
SELECT term, count(*) AS fields, count(DISTINCT dataset_id) AS datasets,
       count(DISTINCT spelling) AS spellings,
       first(spelling ORDER BY spelling_uses DESC, spelling) AS top_spelling,
       first(data_type ORDER BY type_uses DESC, data_type) AS top_type,
       count(*) FILTER ({is_personal()}) AS personal_fields
FROM named_leaves
GROUP BY term
"""

TYPE_CONFLICTS = f"""
WITH {_NAMED_LEAVES},
usual AS (
    SELECT DISTINCT term, data_type AS usual_type, type_uses / term_uses AS usual_share
    FROM named_leaves
    WHERE 2 * type_uses > term_uses
)
SELECT dataset_id, field_path, data_type, term, usual_type, usual_share,
       usual_type IN {ASSESSED_LABELS} AND NOT {IS_ASSESSED} AS escapes_check
FROM named_leaves JOIN usual USING (term)
WHERE data_type <> usual_type
"""

MANIFEST_VALIDATION = """
SELECT dataset_id, 'bad_format' AS problem, 'abort' AS effect, file_type AS found
FROM lake_datasets WHERE coalesce(file_type, '') NOT IN ('avro', 'parquet')
UNION ALL
SELECT dataset_id, 'no_path', 'skip', modelled_path
FROM lake_datasets WHERE trim(coalesce(modelled_path, ''), ' ') = ''
UNION ALL
SELECT dataset_id, 'bad_budget', 'skip', records_to_scan::VARCHAR
FROM lake_datasets WHERE coalesce(records_to_scan, -1) < 0
UNION ALL
SELECT dataset_id, 'zero_budget', 'warn', '0' FROM lake_datasets WHERE records_to_scan = 0
UNION ALL
SELECT dataset_id, 'repeated_path', 'warn', modelled_path
FROM lake_datasets WHERE trim(modelled_path, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY modelled_path ORDER BY dataset_id) > 1
"""

SCAN_COVERAGE = """
WITH scanned AS (
    SELECT dataset_id, count(DISTINCT scanned_at) AS scans, max(scanned_at) AS last_scan,
           (max(max(scanned_at)) OVER ())::DATE - max(scanned_at)::DATE AS age
    FROM field_catalog
    GROUP BY dataset_id
)
SELECT dataset_id, source_system, coalesce(scans, 0) AS scans, last_scan, age::INTEGER AS age_days,
       CASE WHEN lake_datasets.dataset_id IS NULL THEN 'unregistered'
            WHEN last_scan IS NULL THEN 'never_scanned'
            WHEN age > 30 THEN 'stale' ELSE 'fresh' END AS status
FROM lake_datasets FULL JOIN scanned USING (dataset_id)
"""
