"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They hardcode the table schemas and default keywords and use no library code, so that they
validate the plans independently.
"""

from __future__ import annotations

# The default keywords as regex alternations.
PREFIXES = "first|last|middle|full|pass|doc|con|pax|date|email|dob"
SUFFIXES = "nam|num|birth|email|dob"
PARENTS = "passport|passenger|contact|phone"

# Regex patterns for email addresses and international phone numbers.
EMAIL = "'[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}'"
PHONE = "'[+][0-9][0-9 -]{6,}[0-9]'"

ASSESSED_LABELS = "('StringType', 'IntegerType', 'LongType')"
IS_ASSESSED = f"data_type IN {ASSESSED_LABELS}"
IS_CONTAINER = "regexp_matches(data_type, '^(Struct|Array|Map)Type')"
ATTRIBUTE = "string_split(field_path, '.')[-1]"
SOURCE_ELEMENT = "regexp_replace(field_path, '^[.]', '')"


def is_personal(path: str = "field_path") -> str:
    """Build a SQL predicate that applies the keyword rule to ``path``."""
    return f"""(
        regexp_matches(lower({path}), '{PREFIXES}') AND regexp_matches(lower({path}), '{SUFFIXES}')
        OR regexp_matches(lower({path}), '(?s)({PARENTS}).*[.][^.]*({SUFFIXES})[^.]*$'))"""


def path_flag(path: str = "field_path") -> str:
    """Build a SQL expression that is ``Y`` if ``path`` matches the keyword rule, else ``N``."""
    return f"if({is_personal(path)}, 'Y', 'N')"


FIELD_FLAG = f"if({IS_ASSESSED}, {path_flag()}, '-')"

CURRENT_FIELDS = """
latest_records AS (
    SELECT * FROM field_catalog
    QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY dataset_id)
),
current_fields AS (
    SELECT dataset_id, field_path, data_type, last(sample_data ORDER BY record_id) AS sample_data
    FROM latest_records
    GROUP BY dataset_id, field_path, data_type
)"""

VERDICTS = """
verdicts AS (
    SELECT dataset_id, field_path, last(is_personal ORDER BY reviewed_at, review_id) AS verdict
    FROM field_reviews
    WHERE is_personal IS NOT NULL
    GROUP BY dataset_id, field_path
)"""

# ``messages`` is deduplicated by ID, with the original row count in ``copies``. ``booking_entries``
# holds all map entries, and ``booking_values`` every non-null string, int and bigint. An entry of
# the contact array is ``superseded`` if a later element has the same key.
BOOKING_VALUES = """
messages AS (
    SELECT *, count(*) OVER (PARTITION BY msg_id) AS copies FROM booking_messages
    QUALIFY row_number() OVER (PARTITION BY msg_id) = 1
),
passengers AS (
    SELECT msg_id, unnest(pax_array) AS pax, generate_subscripts(pax_array, 1) - 1 AS i
    FROM messages
),
booking_maps AS (
    SELECT msg_id, '.pax_array.extras' AS map_path, [i] AS positions, pax.extras AS items
    FROM passengers
    UNION ALL
    SELECT msg_id, '.contact_array', [generate_subscripts(contact_array, 1) - 1],
           unnest(contact_array)
    FROM messages
    UNION ALL SELECT msg_id, '.contact_email', [], contact_email FROM messages
    UNION ALL SELECT msg_id, '.attrs', [], attrs FROM messages
),
booking_entries AS (
    SELECT *,
           map_path = '.contact_array'
               AND positions < max(positions) OVER (PARTITION BY msg_id, map_path, map_key)
               AS superseded
    FROM (
        SELECT msg_id, map_path, positions,
               unnest(map_keys(items)) AS map_key, unnest(map_values(items)) AS value_text
        FROM booking_maps
    )
),
booking_cells (msg_id, positions, superseded, field_path, value_text) AS (
    SELECT msg_id, positions, superseded, map_path || '.' || map_key, value_text
    FROM booking_entries
    UNION ALL
    SELECT msg_id, [], false,
           unnest(['.msg_id', '.record_locator', '.office_code', '.source_system', '.message_type',
                   '.member_id', '.pax_name.first_name', '.pax_name.last_name', '.remarks']),
           unnest([msg_id::VARCHAR, record_locator, office_code, source_system, message_type,
                   member_id::VARCHAR, pax_name.first_name, pax_name.last_name, remarks])
    FROM messages
    UNION ALL
    SELECT msg_id, [i], false,
           '.pax_array.' || unnest(['first_name', 'last_name', 'dob', 'passport.doc_num',
                                    'passport.country', 'passport.age']),
           unnest([pax.first_name, pax.last_name, pax.dob::VARCHAR, pax.passport.doc_num,
                   pax.passport.country, pax.passport.age::VARCHAR])
    FROM passengers
    UNION ALL
    SELECT msg_id, [i, generate_subscripts(pax.meal_codes, 1) - 1], false,
           '.pax_array.meal_codes', unnest(pax.meal_codes)
    FROM passengers
    UNION ALL
    SELECT msg_id, [generate_subscripts(orig_array, 1) - 1], false,
           '.orig_array', unnest(orig_array)
    FROM messages
    UNION ALL
    SELECT msg_id, [generate_subscripts(dest_array, 1) - 1], false,
           '.dest_array', unnest(dest_array)
    FROM messages
),
booking_values AS (
    SELECT booking_cells.*, source_system, message_type, ingest_ts, copies,
           CASE WHEN field_path IN ('.msg_id', '.member_id') THEN 'LongType'
                WHEN field_path IN ('.pax_array.dob', '.pax_array.passport.age') THEN 'IntegerType'
                ELSE 'StringType' END AS data_type
    FROM booking_cells JOIN messages USING (msg_id)
    WHERE value_text IS NOT NULL
),
booking_strings AS (SELECT * FROM booking_values WHERE data_type = 'StringType')"""

# Equivalent CTEs for members: ``member_entries``, and ``member_values`` with an ``is_string`` flag.
MEMBER_VALUES = """
member_entries AS (
    SELECT member_id, map_path,
           unnest(map_keys(items)) AS map_key, unnest(map_values(items)) AS value_text
    FROM (
        SELECT member_id,
               unnest(['.contact_phone', '.contact_email', '.companions', '.legacy_tags'])
                   AS map_path,
               unnest([contact_phone, contact_email, companions, legacy_tags]) AS items
        FROM loyalty_members
    )
),
member_leaves (member_id, is_string, field_path, value_text) AS (
    SELECT member_id, true,
           unnest(['.card_num', '.first_name', '.second_name', '.middle_name', '.login_email',
                   '.passport.first_name', '.passport.doc_num', '.passport.issuer.country',
                   '.passport.issuer.office_name', '.pass_name.first_name', '.phone.num']),
           unnest([card_num, first_name, second_name, middle_name, login_email,
                   passport.first_name, passport.doc_num, passport.issuer.country,
                   passport.issuer.office_name, pass_name.first_name, phone.num])
    FROM loyalty_members
    UNION ALL
    SELECT member_id, false,
           unnest(['.member_id', '.dob', '.month_num', '.miles_acc', '.points_acc',
                   '.passport.age', '.pass_name.age', '.phone.ext']),
           unnest([member_id, dob, month_num, miles_acc, points_acc,
                   passport.age, pass_name.age, phone.ext])::VARCHAR
    FROM loyalty_members
),
member_values AS (
    SELECT * FROM member_leaves WHERE value_text IS NOT NULL
    UNION ALL
    SELECT member_id, true, map_path || '.' || map_key, value_text
    FROM member_entries WHERE value_text IS NOT NULL
)"""
