"""DuckDB reference queries for the plans in ``structure`` that can be expressed in SQL."""

from lakecensus.plans.shared_sql import BOOKING_VALUES, MEMBER_VALUES, path_flag

FLATTEN_LEAF_VALUES = f"""
WITH {BOOKING_VALUES}
SELECT msg_id, field_path, coalesce(array_to_string(positions, ','), '') AS positions,
       value_text, data_type, {path_flag()} AS personal_data
FROM booking_values
"""

FLATTEN_MAP_ARRAY = f"""
WITH {BOOKING_VALUES}
SELECT msg_id, map_path || '.' || map_key AS field_path,
       last(value_text ORDER BY positions) AS last_value_text,
       count(*)::INTEGER AS entries, {path_flag()} AS personal_data
FROM booking_entries
WHERE map_path = '.contact_array'
GROUP BY msg_id, field_path
"""

_MAP_KEYS = f"""{BOOKING_VALUES}, {MEMBER_VALUES},
all_entries AS (
    SELECT 'booking_messages' AS table_name, msg_id AS id, positions, map_path, map_key,
           if(superseded, NULL, value_text) AS value_text
    FROM booking_entries
    UNION ALL
    SELECT 'loyalty_members', member_id, [], map_path, map_key, value_text FROM member_entries
),
all_keys AS (
    SELECT table_name, map_path, map_key, count(DISTINCT id) AS records,
           coalesce(first(value_text ORDER BY id, positions) FILTER (value_text IS NOT NULL), '')
               AS sample_data
    FROM all_entries
    GROUP BY table_name, map_path, map_key
)"""

MAP_KEY_DISCOVERY = f"""
WITH {_MAP_KEYS}
SELECT *, {path_flag("map_path || '.' || map_key")} AS personal_data FROM all_keys
"""

MAP_KEY_CAP = f"""
WITH {_MAP_KEYS}
SELECT table_name, map_path,
       (row_number() OVER (one_map ORDER BY records DESC, map_key))::INTEGER AS key_rank,
       map_key, records,
       count(*) OVER one_map AS total_keys,
       count(*) OVER one_map > 50 AS is_truncated
FROM all_keys
WINDOW one_map AS (PARTITION BY table_name, map_path)
QUALIFY key_rank <= 50
"""
