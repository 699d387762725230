"""Generate a small edge-case lake: nulls at every depth, ties, duplicates, hot keys, unusual text.

All names, addresses, numbers and malformed strings here are synthetic test data.
"""

import datetime
import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    "",
    "  ",
    "\t",
    "Ana",
    " ANA ",
    "Zoë 😀",
    'say "hi"; a,b\\',
    "two\nlines\r\n",
    "ana@one.example",
    " ANA@one.example ",
    "bo@two.example",
    "mail bo@two.example or +999 123-4567",
    "+99912",
    "x@y.z",
    "no-at-sign",
]
KEYS = [
    "",
    " ",
    "home",
    "Home",
    "a.b",
    "a.",
    "num",
    "it's",
    "`",
    "${x}",
    "prénom",
    "😀",
    "￮",
]
PATHS = [
    "",
    ".",
    "..",
    "dob",
    ".dob",
    ".DOB",
    ".secondName",
    ".second_name ",
    ".economy.seatNum",
    ".eMail",
    ".adobeBuild",
    ".phone",
    ".phone.",
    ".phone.num",
    ".phone.home.num",
    ".phone.number.kind",
    ".phoneNumber",
    ".telephone.enum",
    ".xPhone.😀num",
    ".pax\n.name",
    ".byCard",
    ".byCard.C1234567",
    ".byCard.C7654321.email",
    ".byCard.*",
    ".byCard.12345",
    ".guest.x.id",
    ".guest_list.id",
    ".a%_name",
    ".PRÉNOM",
    "._ _",
]
LABELS = [
    *["StringType"] * 5,
    "IntegerType",
    "LongType",
    "DateType",
    "stringtype",
    "ArrayType(StringType,true)",
    "MapType(StringType,StringType,true)",
]
PAYLOADS = [
    '{"a": 1, "a": {"firstName": "x"}, "b": [[true, null], [2.5e3, "s"]], "c": {}}',
    ' {"": {"": 0}, "a.b": 1, "a": {"b": 2}, "dur\\u00e9e": 1e999} ',
    '{"phone": [{"num": "1"}, {"num": 2}, {"num": "3"}]}',
    '{"a": NaN}',
    "{'a': 1}",
    '{"a": 1} trailing',
    '{"a": ',
    "[1]",
    "null",
    "",
]
DAYS = [
    datetime.datetime(2025, 1, 1),
    datetime.datetime(2025, 1, 1, 23, 59, 59, 120000),
] + [datetime.datetime(2025, month, day) for month, day in [(3, 1), (3, 2), (4, 1)]]

# Table name -> (base row count, non-null columns, whether to add duplicate rows).
_TABLES = {
    "booking_messages": (260, ["ingest_ts"], True),
    "loyalty_members": (130, [], False),
    "flight_holds": (20, [], True),
    "checkin_records": (60, [], False),
    "field_catalog": (
        900,
        ["dataset_id", "scanned_at", "field_path", "data_type"],
        True,
    ),
    "lake_datasets": (30, [], False),
    "field_reviews": (400, ["dataset_id", "field_path", "reviewed_at"], False),
    "schema_versions": (60, ["topic_name", "version_no", "registered_at"], False),
}


def write_edge_case_lake(template_lake: str, output_dir) -> str:
    """Write tables of random edge-case rows using the schemas and config of ``template_lake``."""
    rng = random.Random(7)
    for name, (num_rows, non_null_columns, add_duplicates) in _TABLES.items():
        schema = pq.read_schema(f"{template_lake}/{name}.parquet")
        rows = [
            _random_row(rng, schema, i - 3, non_null_columns) for i in range(num_rows)
        ]
        if add_duplicates:
            rows += rng.choices(rows, k=num_rows // 10) + [rows[num_rows // 4]] * (
                num_rows // 3
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    for name in ("scan_manifest", "keyword_sets"):
        pq.write_table(
            pq.read_table(f"{template_lake}/{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_row(rng, schema, row_id, non_null_columns):
    choices_by_column = {
        "dataset_id": [0] * 20 + list(range(-1, 40)),
        "field_path": PATHS,
        "data_type": LABELS,
        "member_id": range(-5, 150),
        "office_code": ["WEB"] * 12 + ["web", " WEB", ""],
        "source_system": ["A", "A", "a", "", "b/c=é"],
        "message_type": ["Create", "Amend"],
        "topic_name": ["hot", "hot", "Hot", "cold"],
        "file_type": ["avro", "parquet", "Parquet", "avro "],
        "login_email": [f"member{row_id}@one.example", "none@unknown.example"],
        "kiosk_payload": PAYLOADS,
        "schema_json": [json.dumps(_random_avro_record(rng, 3))] * 8
        + ['"string"', '{"type": "rec', ""],
    }
    row = {}
    for field in schema:
        if field.name not in non_null_columns and rng.random() < 0.2:
            row[field.name] = None
        elif field.name in choices_by_column:
            row[field.name] = rng.choice(choices_by_column[field.name])
        else:
            row[field.name] = _random_value(rng, field.type)
    if "login_email" in row and 0 <= row_id < len(TEXTS):
        row["login_email"] = TEXTS[row_id]
    row[schema[0].name] = str(row_id) if pa.types.is_string(schema[0].type) else row_id
    return row


def _random_value(rng, dtype):
    def random_nullable_value(child_type):
        return None if rng.random() < 0.3 else _random_value(rng, child_type)

    if pa.types.is_struct(dtype):
        return {field.name: random_nullable_value(field.type) for field in dtype}
    if pa.types.is_map(dtype):
        return [
            (key, random_nullable_value(dtype.item_type))
            for key in rng.sample(KEYS, rng.randrange(5))
        ]
    if pa.types.is_list(dtype):
        return [
            random_nullable_value(dtype.value_type) for _ in range(rng.randrange(4))
        ]
    scalar_choices = [
        (pa.types.is_string, TEXTS),
        (pa.types.is_integer, [-1, 0, 2, 10]),
        (
            pa.types.is_floating,
            [0.0, 12.0, -0.5, 1e7, 2.0**-12, float("nan"), float("-inf")],
        ),
        (pa.types.is_boolean, [True, False]),
        (pa.types.is_binary, [b"", b"\x00\xff"]),
        (pa.types.is_decimal, [Decimal("0.00"), Decimal("-12.50")]),
        (pa.types.is_date, [day.date() for day in DAYS]),
        (pa.types.is_timestamp, DAYS),
    ]
    return rng.choice(
        next(values for matches_type, values in scalar_choices if matches_type(dtype))
    )


def _random_avro_record(rng, depth):
    def random_field_type(remaining_depth):
        leaf_types = [
            "string",
            ["null", "int"],
            ["int", "string"],
            "R",
            {"type": "enum", "name": "E"},
        ]
        if remaining_depth == 0 or rng.random() < 0.5:
            return rng.choice(leaf_types)
        return rng.choice(
            [
                _random_avro_record(rng, remaining_depth - 1),
                [_random_avro_record(rng, remaining_depth - 1), "null"],
                ["long", _random_avro_record(rng, remaining_depth - 1)],
                {"type": "array", "items": random_field_type(remaining_depth - 1)},
                {"type": "map", "values": random_field_type(remaining_depth - 1)},
            ]
        )

    names = rng.choices(
        ["phone", "num", "Num", "firstName", "code"], k=rng.randrange(5)
    )
    fields = [{"name": name, "type": random_field_type(depth)} for name in names]
    return {
        "type": "record",
        "name": "R",
        "fields": [*fields, {"name": "bare"}, {"type": "int"}],
    }
