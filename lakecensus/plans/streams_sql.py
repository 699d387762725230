"""DuckDB reference queries for the plans in ``streams`` with deterministic final results."""

from lakecensus.plans.shared_sql import (
    BOOKING_VALUES,
    CURRENT_FIELDS,
    FIELD_FLAG,
    is_personal,
    path_flag,
)

FIRST_SAMPLES_BY_SYSTEM = f"""
WITH {BOOKING_VALUES}
SELECT source_system, field_path, first(value_text ORDER BY msg_id, positions) AS sample_data,
       min(msg_id) AS sample_id, {path_flag()} AS personal_data
FROM booking_values
WHERE NOT superseded
GROUP BY source_system, field_path
"""

DAILY_PERSONAL_COUNTS = f"""
WITH {BOOKING_VALUES},
personal AS (SELECT msg_id, count(*) AS hits FROM booking_values WHERE {is_personal()} GROUP BY 1)
SELECT event_ts::DATE AS event_day, source_system, count(*) AS messages,
       count(hits) AS personal_messages, coalesce(sum(hits), 0)::BIGINT AS personal_values
FROM messages LEFT JOIN personal USING (msg_id)
WHERE event_ts IS NOT NULL
GROUP BY event_day, source_system
"""

DATASET_STATUS = f"""
WITH {CURRENT_FIELDS}
SELECT dataset_id, scanned_at AS last_scan, count(*) AS fields,
       count(*) FILTER ({FIELD_FLAG} = 'Y') AS personal_fields
FROM (SELECT DISTINCT dataset_id, scanned_at, field_path, data_type FROM latest_records)
GROUP BY dataset_id, scanned_at
"""
