"""DuckDB reference queries for the ``budgets`` plans that can be expressed in SQL."""

from lakecensus.plans.shared_sql import BOOKING_VALUES, is_personal

BOUNDED_SAMPLE = """
SELECT office_code,
       (row_number() OVER (PARTITION BY office_code ORDER BY msg_id))::INTEGER AS row_no,
       msg_id, record_locator, ingest_ts, remarks
FROM booking_messages
QUALIFY row_no <= 100
"""

ROW_BUDGET_COVERAGE = f"""
WITH {BOOKING_VALUES},
ranks AS (
    SELECT DISTINCT msg_id,
           rank() OVER (PARTITION BY source_system, message_type ORDER BY msg_id) AS row_no
    FROM booking_messages
),
first_seen AS (
    SELECT source_system, message_type, {is_personal()} AS personal, min(row_no) AS row_no
    FROM booking_values JOIN ranks USING (msg_id)
    GROUP BY source_system, message_type, field_path
)
SELECT source_system, message_type, budget,
       count(*) FILTER (row_no <= budget) AS found_paths,
       count(*) AS total_paths,
       count(*) FILTER (personal AND row_no <= budget) AS found_personal,
       count(*) FILTER (personal) AS total_personal
FROM (SELECT *, unnest([1, 10, 100, 1000, 10000]) AS budget FROM first_seen)
GROUP BY source_system, message_type, budget
"""
