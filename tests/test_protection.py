"""Tests for pseudonymization, re-identification risk and erasure, using synthetic data and keys."""

import datetime
import hmac
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql.types import StringType, StructType

from lakecensus.jobs import erasure
from lakecensus.operators.pseudonyms import pseudonymize
from lakecensus.plans import protection
from tests import brute_force as slow
from tests.support import assert_same_rows, file_mtimes, load_table


def token(text, secret=protection.DEMO_SECRET):
    return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()


def test_pseudonymize_changes_only_pii_values(spark):
    schema = """
        dob double, pax array<struct<first_name: string, seat: int>>,
        docs map<string, struct<num: string, expiry: int>>, attrs map<string, array<string>>"""

    def make_rows(mask, dob):
        pax = [(mask("Ana"), 1), None, (None, None), (mask(""), 2)]
        docs = {"visa": (mask("Ana"), 2033), "none": None}
        return [
            (dob, pax, docs, {"Email": [mask("é"), None], "meal": ["veg"]}),
            (None,) * 4,
        ]

    secret = "longer than a block " * 4
    source_df = spark.createDataFrame(make_rows(str, 1980.0) * 2, schema)
    pseudonymized_df = pseudonymize(source_df, secret)
    assert pseudonymized_df.dtypes == source_df.dtypes
    assert (
        pseudonymized_df.collect() == make_rows(partial(token, secret=secret), None) * 2
    )


def test_pseudonymized_copy(spark, lake, tmp_path):
    expected = []
    for table in protection.NESTED_DATASETS:
        schema, rows = load_table(lake, table)
        values_by_field = defaultdict(list)
        for path, dtype, value, *_ in (
            node for row in rows for node in slow.walk_nodes(row, schema)
        ):
            if (text := slow.as_text(value, dtype)) is None:
                continue
            if not slow.is_personal(path):
                values_by_field[path, "kept"].append(text)
            elif isinstance(dtype, StringType):
                values_by_field[path, "token"].append(token(text))
            else:
                values_by_field[path, "nulled"] = []
        for key, values in values_by_field.items():
            expected.append(
                (table, *key, len(values), len(set(values)), min(values, default=None))
            )

    spark.range(1).write.parquet(str(tmp_path / "loyalty_members"))
    assert_same_rows(
        protection.pseudonymized_copy(spark, lake, str(tmp_path)), expected
    )
    output_df = spark.read.parquet(str(tmp_path / "loyalty_members"))
    schema, rows = load_table(lake, "loyalty_members")
    assert (output_df.schema.simpleString(), output_df.count()) == (
        schema.simpleString(),
        len(rows),
    )
    assert not any(b"demo-key" in path.read_bytes() for path in file_mtimes(tmp_path))


def test_reidentification_risk(spark, lake):
    def flatten_scalars(value, struct, path=""):
        for field in struct:
            field_value = (value or {}).get(field.name)
            field_path = f"{path}.{field.name}"
            if isinstance(field.dataType, StructType):
                yield from flatten_scalars(field_value, field.dataType, field_path)
            elif not isinstance(field.dataType, slow.NESTED_TYPES):
                yield field_path, field_value

    schema, rows = load_table(lake, "loyalty_members")
    members = [dict(flatten_scalars(row, schema)) for row in rows]
    paths = sorted(
        p for p in members[0] if not slow.is_personal(p) and p != ".member_id"
    )
    expected = []
    for quasi_identifiers in (
        subset for size in (1, 2, 3) for subset in combinations(paths, size)
    ):
        values = (
            tuple(member[path] for path in quasi_identifiers) for member in members
        )
        sizes = list(Counter(value for value in values if None not in value).values())
        counts = (
            sum(sizes),
            len(sizes),
            sizes.count(1),
            sum(size for size in sizes if size < 5),
        )
        expected.append((",".join(quasi_identifiers), len(quasi_identifiers), *counts))
    assert_same_rows(protection.reidentification_risk(spark, lake), expected)


def test_erasure_resumes_after_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    day1, day2, day3 = (datetime.datetime(2025, 1, day) for day in (1, 2, 3))
    retained_messages = [
        (day1, 1, "A", 1),
        (day1, None, "", 1),
        (day3, 1, "C", 1),
        (None,) * 4,
    ]
    erased_messages = [
        (day1, 9, "A", 1),
        (day1, 9, "", None),
        *[(day2, None, "A", 1)] * 2,
    ]
    retained_checkins = [(day1, "a", 1.0), (day1, "", 1.0)]
    erased_checkins = [(None, "A", 1.0)]
    tables = {
        "booking_messages": spark.createDataFrame(
            retained_messages + erased_messages,
            "at timestamp_ntz, member_id long, record_locator string, dob int",
        ),
        "checkin_records": spark.createDataFrame(
            retained_checkins + erased_checkins,
            "at timestamp_ntz, record_locator string, dob double",
        ),
    }
    paths = {name: str(tmp_path / name) for name in tables}
    for name, df in tables.items():
        erasure.write_partitioned_by_day(df, "at", paths[name])
    mtimes_before = file_mtimes(
        day3_dir := tmp_path / "booking_messages/stored_day=2025-01-03"
    )
    mark_rows = partial(
        erasure.mark_former_members, members=spark.sql("SELECT 1L AS member_id")
    )
    run_erasure = partial(
        erasure.erase, spark, paths, mark_rows, str(tmp_path / "journal")
    )

    def interrupt_before_checkins(
        spark, folder, path, original_apply=erasure._apply_outcome
    ):
        if path == paths["checkin_records"]:
            raise KeyboardInterrupt
        return original_apply(spark, folder, path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(erasure, "_apply_outcome", interrupt_before_checkins)
        run_erasure()
    assert_same_rows(
        run_erasure(),
        [
            ("booking_messages", day1.date(), 2, 2, 1),
            ("booking_messages", day2.date(), 2, 0, 2),
            ("booking_messages", day3.date(), 0, 1, 0),
            ("booking_messages", None, 0, 1, 0),
            ("checkin_records", day1.date(), 0, 2, 0),
            ("checkin_records", None, 1, 0, 1),
        ],
    )
    for path, retained_rows in zip(
        paths.values(), (retained_messages, retained_checkins)
    ):
        assert_same_rows(spark.read.parquet(path).drop("stored_day"), retained_rows)
    assert mtimes_before and file_mtimes(day3_dir) == mtimes_before
    assert run_erasure().filter("erased_rows > 0").isEmpty()
