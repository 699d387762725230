"""DuckDB reference queries for the plans in ``profiles`` with deterministic results."""

from lakecensus.plans.shared_sql import BOOKING_VALUES, path_flag

FIELD_PROFILE = f"""
WITH {BOOKING_VALUES}
SELECT field_path,
       count(*) AS value_count,
       count(DISTINCT msg_id) AS messages,
       count(DISTINCT msg_id) / (SELECT count(*) FROM messages) AS fill_rate,
       count(DISTINCT value_text) AS distinct_values,
       count(*) FILTER (trim(value_text, ' ') = '') AS blank_values,
       max(length(value_text))::INTEGER AS max_length,
       {path_flag()} AS personal_data
FROM booking_values
GROUP BY field_path
"""

LENGTH_QUANTILES = f"""
WITH {BOOKING_VALUES},
lengths AS (
    SELECT field_path, length(value_text)::INTEGER AS size, unnest(range(copies))
    FROM booking_strings
)
SELECT field_path, count(*) AS value_count, quantile_disc(size, 0.5) AS p50,
       quantile_disc(size, 0.9) AS p90, quantile_disc(size, 0.99) AS p99, max(size) AS max_length
FROM lengths
GROUP BY field_path
"""
