"""DuckDB reference queries for the plans in ``personal_values``."""

from lakecensus.plans.shared_sql import (
    BOOKING_VALUES,
    EMAIL,
    MEMBER_VALUES,
    PHONE,
    is_personal,
    path_flag,
)

VALUE_PATTERN_CHECK = f"""
WITH {BOOKING_VALUES}
SELECT field_path,
       count(*) AS value_count,
       count(*) FILTER (regexp_matches(value_text, {EMAIL})) AS email_values,
       count(*) FILTER (regexp_matches(value_text, {PHONE})) AS phone_values,
       {path_flag()} AS personal_data
FROM booking_strings
GROUP BY field_path
HAVING email_values > 0 OR phone_values > 0
"""

PERSONAL_VALUE_SPREAD = f"""
WITH {BOOKING_VALUES}, {MEMBER_VALUES},
known AS (
    SELECT DISTINCT field_path AS member_path, lower(trim(value_text, ' ')) AS text
    FROM member_values
    WHERE is_string AND {is_personal()} AND text <> ''
),
unflagged AS (
    SELECT DISTINCT field_path AS booking_path, lower(trim(value_text, ' ')) AS text
    FROM booking_strings
    WHERE NOT {is_personal()} AND text <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY booking_path) AS booking_values FROM unflagged)
SELECT member_path, booking_path, count(*) AS shared_values, booking_values,
       count(*) / booking_values AS overlap_share
FROM known JOIN counted USING (text)
GROUP BY member_path, booking_path, booking_values
"""

SUBJECT_DATA_LOCATOR = f"""
WITH {BOOKING_VALUES},
addresses AS (
    SELECT member_id, lower(trim(login_email, ' ')) AS address
    FROM loyalty_members
    WHERE address <> ''
    QUALIFY count(*) OVER (PARTITION BY address) = 1
)
SELECT member_id, field_path, count(DISTINCT msg_id) AS messages, min(msg_id) AS first_msg_id,
       max(ingest_ts) AS last_ingest_ts
FROM booking_strings JOIN addresses ON lower(trim(value_text, ' ')) = address
GROUP BY member_id, field_path
"""
