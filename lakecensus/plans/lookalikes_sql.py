"""Brute-force DuckDB reference queries for the ``lookalikes`` plans expressible in SQL."""

from lakecensus.plans.shared_sql import (
    CURRENT_FIELDS,
    IS_CONTAINER,
    SOURCE_ELEMENT,
    VERDICTS,
)

_OVERLAPS = f"""{CURRENT_FIELDS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_id) AS paths
    FROM (SELECT DISTINCT dataset_id, lower({SOURCE_ELEMENT}) AS token FROM current_fields)
),
compared AS (
    SELECT a.dataset_id AS dataset_a, b.dataset_id AS dataset_b, count(*) AS common,
           a.paths + b.paths - count(*) AS either
    FROM members AS a JOIN members AS b USING (token)
    GROUP BY a.dataset_id, b.dataset_id, a.paths, b.paths
)"""

SIMILAR_DATASETS = f"""
WITH {_OVERLAPS}
SELECT dataset_a, dataset_b, common / either AS similarity
FROM compared
WHERE dataset_a < dataset_b AND 5 * common >= 3 * either
"""

DATASET_FAMILIES = f"""
WITH RECURSIVE {_OVERLAPS},
links AS MATERIALIZED (SELECT dataset_a, dataset_b FROM compared WHERE 5 * common >= 4 * either),
reached (dataset_id, paths, other) AS (
    SELECT DISTINCT dataset_id, paths, dataset_id FROM members
    UNION
    SELECT dataset_id, paths, dataset_b FROM reached JOIN links ON other = dataset_a
)
SELECT dataset_id, paths, min(other) AS family_id, count(*) AS family_size
FROM reached
GROUP BY dataset_id, paths
"""

FAMILY_VERDICTS = f"""
WITH families AS ({DATASET_FAMILIES}), {CURRENT_FIELDS}, {VERDICTS},
judged AS (
    SELECT family_id, lower({SOURCE_ELEMENT}) AS token, verdict
    FROM verdicts JOIN families USING (dataset_id)
),
unreviewed AS (
    SELECT DISTINCT dataset_id, field_path, lower({SOURCE_ELEMENT}) AS token
    FROM current_fields ANTI JOIN verdicts USING (dataset_id, field_path)
    WHERE NOT {IS_CONTAINER}
)
SELECT dataset_id, field_path, family_id,
       count(*) FILTER (verdict) AS personal_verdicts,
       count(*) FILTER (NOT verdict) AS harmless_verdicts,
       if(personal_verdicts >= harmless_verdicts, 'Y', 'N') AS suggested_flag
FROM unreviewed JOIN families USING (dataset_id) JOIN judged USING (family_id, token)
GROUP BY dataset_id, field_path, family_id
"""
