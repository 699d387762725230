"""DuckDB reference queries for the ``inventories`` plans that can be expressed in SQL."""

from lakecensus.plans.shared_sql import BOOKING_VALUES, path_flag

DAILY_PARTITION_INVENTORY = f"""
WITH {BOOKING_VALUES}
SELECT ingest_ts::DATE AS ingest_day, field_path, count(*) AS value_count,
       min(msg_id) AS first_msg_id, {path_flag()} AS personal_data
FROM booking_values
GROUP BY ingest_day, field_path
"""
