"""Compare schema traversal plans with a pure Python reference on regular and edge-case tables."""

import json
import re
from collections import Counter
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType, AtomicType, MapType, StringType, StructType

from lakecensus.functions.types import type_label
from lakecensus.operators.json_columns import inventory_json
from lakecensus.plans import (
    budgets,
    embedded,
    inventories,
    reports,
    reviews,
    streams,
    structure,
)
from lakecensus.plans.manifests import SCHEDULED_DATASETS
from lakecensus.plans.tables import CUSTOMER_DATASETS, DATASETS, FEED
from tests import brute_force as slow
from tests.support import assert_same_rows, csv_rows, load_table, without_broadcasts


@pytest.fixture(autouse=True)
def odd_tables_count_as_large(spark, request):
    """Disable broadcast joins for odd_lake tests to exercise the large-table code paths."""
    with (
        without_broadcasts(spark) if "odd_lake" in request.node.name else nullcontext()
    ):
        yield


def expected_first_value_records(lake, table, row_limit):
    schema, rows = load_table(lake, table)
    return slow.first_value_records(rows[:row_limit], schema)


def fill_nulls(rows):
    return [tuple(value or "" for value in row) for row in rows]


def test_parquet_dataset_inventory(spark, lake):
    records = expected_first_value_records(lake, "booking_messages", 100)
    expected = slow.inventory_rows(
        records, "sat_booking", "Booking", "booking_messages", "ZORVA"
    )
    assert_same_rows(inventories.parquet_dataset_inventory(spark, lake), expected)


def test_avro_dataset_inventory(spark, lake):
    expected = []
    for table in ("loyalty_members", "flight_holds"):
        records = expected_first_value_records(lake, table, 100)
        expected += slow.inventory_rows(
            records, table, "export", f"{table}.avro", "lake"
        )
    assert_same_rows(inventories.avro_dataset_inventory(spark, lake), expected)


def test_lake_inventory(spark, lake):
    expected = []
    for table in DATASETS:
        records = expected_first_value_records(lake, table, None)
        expected += slow.inventory_rows(records, table, "raw", table, "lake")
    assert_same_rows(inventories.lake_inventory(spark, lake), expected)


def test_frame_inventory(spark, lake):
    message_schema, messages = load_table(lake, "booking_messages")
    member_schema, members = load_table(lake, "loyalty_members")
    members_by_id = {member["member_id"]: member for member in members}
    fields = [
        member_schema[name]
        for name in ("first_name", "birth_date", "passport", "phone")
    ]
    schema = StructType([message_schema["msg_id"], message_schema["contact_array"]])
    schema.add("passenger", StructType(fields))
    rows = [
        {**row, "passenger": members_by_id.get(row["member_id"])}
        for row in messages[:1000]
    ]
    expected = slow.inventory_rows(
        slow.first_value_records(rows, schema), "booked_members"
    )
    assert_same_rows(inventories.frame_inventory(spark, lake), expected)


def test_feed_field_records(spark, lake):
    schema, messages = load_table(lake, "booking_messages")
    expected = [
        (*feed, name, sample, label)
        for feed, rows in slow.group_rows(messages, *FEED).items()
        for name, _, sample, label in slow.first_value_records(rows, schema)
    ]
    assert_same_rows(inventories.feed_field_records(spark, lake), expected)


def test_all_type_inventory(spark, lake):
    schema, rows = load_table(lake, "checkin_records")
    records = slow.full_records(rows, schema)
    expected = [
        (name, label, sample, slow.flag(name, label)) for name, sample, label in records
    ]
    assert_same_rows(inventories.all_type_inventory(spark, lake), expected)


def test_lake_report_job(spark, lake, tmp_path):
    expected = []
    for entry in load_table(lake, "scan_manifest")[1]:
        table = entry["modelled_path"]
        row_limit = entry["records_to_scan"]
        is_supported = (
            entry["file_type"] in ("avro", "parquet") and table in SCHEDULED_DATASETS
        )
        if is_supported and row_limit is not None and row_limit >= 0:
            labels = (
                entry["satellite_table"],
                entry["message_type"],
                table,
                entry["source_system"],
            )
            expected += slow.report_rows(
                expected_first_value_records(lake, table, row_limit), *labels
            )
    assert_same_rows(reports.lake_report_job(spark, lake, str(tmp_path)), expected)
    assert_same_rows(csv_rows(tmp_path)[1], fill_nulls(expected))


def test_lake_report_full(spark, lake, tmp_path):
    expected = []
    for table in DATASETS:
        schema, rows = load_table(lake, table)
        expected += slow.report_rows(
            slow.full_records(rows, schema), table, "raw", table, "lake"
        )
    assert_same_rows(reports.lake_report_full(spark, lake, str(tmp_path)), expected)
    assert_same_rows(csv_rows(tmp_path)[1], fill_nulls(expected))


def test_shared_lake_inventory(spark, small_lake):
    expected = []
    for table in reports.SHARED_TABLES:
        schema, rows = load_table(small_lake, table)
        for field in schema:
            if isinstance(field.dataType, ArrayType):
                expected.append(
                    (table, field.name, type_label(field.dataType), "", "-")
                )
            elif isinstance(field.dataType, slow.SAMPLED_TYPES):
                pairs = ((row[schema[0].name], row[field.name]) for row in rows)
                _, sample = min(pair for pair in pairs if pair[1] is not None)
                flag = (
                    "Y"
                    if slow.is_personal(field.name, reports.SHARED_KEYWORDS)
                    else "N"
                )
                expected.append(
                    (table, field.name, type_label(field.dataType), str(sample), flag)
                )
    assert_same_rows(reports.shared_lake_inventory(spark, small_lake), expected)
    flagged = {row[1] for row in expected if row[4] == "Y"}
    assert flagged == {"c_custkey", "c_name", "s_name", "o_custkey", "user_id"}


def walk_struct_fields(dtype, path="", parent=""):
    """Yield (path, parent, type) for each struct field in depth-first order."""
    if isinstance(dtype, ArrayType):
        yield from walk_struct_fields(dtype.elementType, path, parent)
    elif isinstance(dtype, MapType):
        yield from walk_struct_fields(dtype.valueType, f"{path}.*", parent)
    elif isinstance(dtype, StructType):
        for field in dtype:
            field_path = f"{path}.{field.name}"
            yield field_path, parent, field.dataType
            yield from walk_struct_fields(field.dataType, field_path, field_path)


def test_schema_flatten(spark, small_lake):
    schemas = {table: load_table(small_lake, table)[0] for table in DATASETS}
    expected = [
        (table, position, path, parent, type_label(dtype))
        for table, schema in schemas.items()
        for position, (path, parent, dtype) in enumerate(
            walk_struct_fields(schema), start=1
        )
    ]
    assert_same_rows(structure.schema_flatten(spark, small_lake), expected)
    assert (".travel_docs.*.expiry", ".travel_docs", "DateType") in [
        row[2:] for row in expected
    ]


def test_unsupported_fields(spark, lake):
    expected = []
    for table in DATASETS:
        schema, rows = load_table(lake, table)
        non_null_counts = Counter()
        for row in rows:
            nodes = slow.walk_nodes(row, schema)
            non_null_counts.update(
                {(p, type_label(t)) for p, t, value, *_ in nodes if value is not None}
            )
        for path, _, dtype in walk_struct_fields(schema):
            location = "field"
            supported_types = slow.SAMPLED_TYPES + slow.NESTED_TYPES
            if isinstance(dtype, ArrayType):
                location = "element"
                supported_types = (StringType, StructType, MapType)
                dtype = dtype.elementType
            if ".*" not in path and not isinstance(dtype, supported_types):
                label = type_label(dtype)
                expected.append(
                    (
                        table,
                        path,
                        location,
                        label,
                        non_null_counts[path, label],
                        slow.flag(path),
                    )
                )
    assert_same_rows(structure.unsupported_fields(spark, lake), expected)


def test_all_null_fields(spark, lake):
    schema, messages = load_table(lake, "booking_messages")
    fields = [
        path
        for path, _, dtype in walk_struct_fields(schema)
        if "StructType" not in type_label(dtype)
    ]
    expected = []
    for feed, rows in slow.group_rows(messages, *FEED).items():
        non_null_paths = {
            path for row in rows for path, _ in slow.values(row, schema, AtomicType)
        }
        for field in fields:
            if not any(f"{path}.".startswith(f"{field}.") for path in non_null_paths):
                expected.append((*feed, field, len(rows), slow.flag(field)))
    assert_same_rows(structure.all_null_fields(spark, lake), expected)


def test_leaf_samples(spark, lake):
    expected = []
    for table in CUSTOMER_DATASETS:
        schema, rows = load_table(lake, table)
        samples = {}
        for row in rows:
            for path, dtype, value, _, keys in slow.walk_nodes(row, schema):
                if (
                    isinstance(dtype, slow.SAMPLED_TYPES)
                    and not keys
                    and samples.get(path) is None
                ):
                    samples[path] = (
                        None if value is None else (str(value), row[schema[0].name])
                    )
        expected += [
            (table, path, *(sample or ("", None))) for path, sample in samples.items()
        ]
    assert_same_rows(structure.leaf_samples(spark, lake), expected)


def test_first_non_null(spark, lake):
    schema, messages = load_table(lake, "booking_messages")

    def find_first_non_null(rows, field):
        for row_number, row in enumerate(rows, start=1):
            if (value := row[field.name]) is not None:
                if isinstance(field.dataType, StructType):
                    value = [member for member in value.values() if member is not None]
                return row["msg_id"], value in ("", [], {}), row_number
        return None, None, None

    offices = slow.group_rows(messages, "office_code").items()
    expected = [
        (*office, f.name, *find_first_non_null(rows, f))
        for office, rows in offices
        for f in schema
    ]
    assert_same_rows(budgets.first_non_null(spark, lake), expected)


def test_sample_blind_spots(spark, lake):
    expected = []
    for table in CUSTOMER_DATASETS:
        schema, rows = load_table(lake, table)
        records = expected_first_value_records(lake, table, 100)
        listed_paths = {
            name for name, _, _, label in records if slow.flag(name, label) != "-"
        }
        sampled_paths = {name for name, _, sample, _ in records if sample}
        key_col = schema[0].name
        path_key_pairs = {
            (p, row[key_col])
            for row in rows
            for p, text in slow.values(row, schema)
            if text
        }
        for path, count in Counter(path for path, _ in path_key_pairs).items():
            if path not in sampled_paths:
                kind = "unsampled" if path in listed_paths else "unlisted"
                expected.append((table, path, kind, count, slow.flag(path)))
    assert_same_rows(budgets.sample_blind_spots(spark, lake), expected)


def test_keyword_greedy_cover(spark, lake):
    latest_labels = {}
    for row in sorted(
        load_table(lake, "field_reviews")[1], key=lambda row: row["reviewed_at"]
    ):
        if row["is_personal"] is not None and not slow.is_personal(row["field_path"]):
            latest_labels[row["dataset_id"], row["field_path"]] = row["is_personal"]
    uncovered_fields = []
    for (_, path), is_pii in latest_labels.items():
        words = re.findall("[A-Z]*[a-z]+|[A-Z]+", path)
        uncovered_fields.append(
            ({word.lower() for word in words if len(word) > 2}, is_pii)
        )
    expected = []
    for rank in range(1, 21):
        counts = Counter(
            (word, is_pii) for words, is_pii in uncovered_fields for word in words
        )
        losses = [
            (counts[word, False] - counts[word, True], word) for word, _ in counts
        ]
        loss, word = min(losses, default=(0, ""))
        if loss >= 0:
            break
        expected.append((rank, word, counts[word, True], counts[word, False]))
        uncovered_fields = [field for field in uncovered_fields if word not in field[0]]
    assert expected
    assert_same_rows(reviews.keyword_greedy_cover(spark, lake), expected)


def test_stream_new_field_alerts(spark, lake):
    systems = {
        r["dataset_id"]: r["source_system"]
        for r in load_table(lake, "lake_datasets")[1]
    }
    valid_alerts = {
        (
            row["dataset_id"],
            row["field_path"],
            row["scanned_at"],
            systems.get(row["dataset_id"]),
        )
        for row in load_table(lake, "field_catalog")[1]
        if row["data_type"] in ("StringType", "IntegerType", "LongType")
        and slow.is_personal(row["field_path"])
    }
    alerts = [
        tuple(row) for row in streams.stream_new_field_alerts(spark, lake).collect()
    ]
    assert set(alerts) <= valid_alerts
    assert_same_rows(
        [alert[:2] for alert in alerts], {record[:2] for record in valid_alerts}
    )


def parse_json_object(text):
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_scalars(value, path):
    if isinstance(value, dict):
        return [
            leaf
            for key, item in value.items()
            for leaf in json_scalars(item, f"{path}.{key}")
        ]
    if isinstance(value, list):
        return [leaf for item in value for leaf in json_scalars(item, path)]
    json_types = {str: "string", bool: "boolean", int: "number", float: "number"}
    return [] if value is None else [(path, json_types[type(value)])]


def test_json_payload_inventory(spark, lake, tmp_path):
    ids_by_leaf, rejected = {}, []
    for row in load_table(lake, "checkin_records")[1]:
        if (document := parse_json_object(row["kiosk_payload"])) is not None:
            for leaf in json_scalars(document, ".kiosk_payload"):
                ids_by_leaf.setdefault(leaf, []).append(row["checkin_id"])
        elif row["kiosk_payload"] is not None:
            rejected.append((row["checkin_id"], row["kiosk_payload"]))
    expected = [
        (path, json_type, len(ids), len(set(ids)), min(ids), slow.flag(path))
        for (path, json_type), ids in ids_by_leaf.items()
    ]
    assert_same_rows(
        embedded.json_payload_inventory(spark, lake, str(tmp_path)), expected
    )
    embedded.json_payload_inventory(spark, lake, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("reason"), rejected
    )


def test_rejected_payloads_include_reason(spark):
    payloads = ["{", "[]", '{"a":' * 200_000 + "1" + "}" * 200_000]
    payloads_df = spark.createDataFrame(enumerate(payloads), "id long, payload string")
    reasons_df = inventory_json(payloads_df, "id", "payload").rejected.select(
        "id", "reason"
    )
    assert_same_rows(reasons_df, enumerate(["not_json", "wrong_shape", "too_deep"]))


def avro_fields(schema, path="", depth=1):
    """Return the Avro type name and a {path: (type, depth)} mapping of its nested fields."""
    if isinstance(schema, list):
        branches = [branch for branch in schema if branch != "null"]
        return (
            avro_fields(branches[0], path, depth)
            if len(branches) == 1
            else ("union", {})
        )
    if isinstance(schema, str):
        return schema, {}
    if schema["type"] == "array":
        return "array", avro_fields(schema["items"], path, depth)[1]
    if schema["type"] == "map":
        return "map", avro_fields(schema["values"], f"{path}.*", depth)[1]
    fields = {}
    for field in schema.get("fields", []):
        if {"name", "type"} <= set(field) and (
            field_path := f"{path}.{field['name']}"
        ) not in fields:
            avro_type, nested_fields = avro_fields(field["type"], field_path, depth + 1)
            fields |= {field_path: (avro_type, depth), **nested_fields}
    return schema["type"], fields


def parse_record_schemas(lake):
    versions = load_table(lake, "schema_versions")[1]
    parsed = ((row, parse_json_object(row["schema_json"])) for row in versions)
    return [
        {**row, "fields": avro_fields(schema)[1]}
        for row, schema in parsed
        if schema and schema.get("type") == "record" and "fields" in schema
    ]


def test_schema_text_flatten(spark, lake, tmp_path):
    valid_schemas = parse_record_schemas(lake)
    expected = [
        (row["schema_id"], path, avro_type, depth, slow.flag(path))
        for row in valid_schemas
        for path, (avro_type, depth) in row["fields"].items()
    ]
    assert_same_rows(embedded.schema_text_flatten(spark, lake, str(tmp_path)), expected)
    quarantined_ids = pq.read_table(tmp_path / "quarantine")["schema_id"].to_pylist()
    all_ids = [row["schema_id"] for row in load_table(lake, "schema_versions")[1]]
    assert (
        sorted(quarantined_ids + [row["schema_id"] for row in valid_schemas]) == all_ids
    )


def test_schema_version_changes(spark, lake):
    expected = []
    for (topic,), versions in slow.group_rows(
        parse_record_schemas(lake), "topic_name"
    ).items():
        versions.sort(key=lambda row: (row["version_no"], row["schema_id"]))
        for before, after in zip(versions, versions[1:]):
            for path in before["fields"] | after["fields"]:
                old_type, new_type = (
                    row["fields"].get(path, [None])[0] for row in (before, after)
                )
                kind = (
                    "added"
                    if old_type is None
                    else "removed" if new_type is None else "retyped"
                )
                change = (
                    topic,
                    before["schema_id"],
                    kind,
                    old_type,
                    new_type,
                    slow.flag(path),
                )
                expected += (
                    [(after["schema_id"], path, *change)]
                    if old_type != new_type
                    else []
                )
    assert expected
    assert_same_rows(embedded.schema_version_changes(spark, lake), expected)
