"""Tests that estimates match the exact counts within their stated error bounds."""

import math
from collections import Counter, defaultdict

from pyspark.sql.types import StringType

from lakecensus.operators.profiles import sample_records, estimate_cardinality
from lakecensus.plans import profiles
from lakecensus.plans.tables import read_messages
from tests import brute_force as slow
from tests.support import assert_same_rows, load_table


def test_cardinality(spark, lake):
    schema, messages = load_table(lake, "booking_messages")
    values_by_group = defaultdict(list)
    for row in messages:
        for path, text in slow.values(row, schema):
            values_by_group["system", row["source_system"], path].append(text)
            values_by_group["lake", None, path].append(text)

    rows = profiles.approx_field_cardinality(spark, lake).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(v)) for key, v in values_by_group.items()],
    )
    relative_errors = [
        (abs(row[4] - (exact := len(set(values_by_group[row[:3]])))) - 2) / exact
        for row in rows
    ]
    assert max(relative_errors) <= 0.15
    assert sum(error > 0.05 for error in relative_errors) <= 0.05 * len(rows)
    assert min(row.distinct_estimate for row in rows) >= 1


def test_high_cardinality_estimate_ignores_duplicates(spark):
    distinct_df = spark.range(60_000).selectExpr("id", "string(id % 2) AS system")
    estimates_df = estimate_cardinality(distinct_df, "system").drop("value_count")
    duplicated_df = distinct_df.union(distinct_df.filter("id % 3 = 0")).repartition(5)
    assert_same_rows(
        estimate_cardinality(duplicated_df, "system").drop("value_count"), estimates_df
    )
    total_estimate = (
        estimates_df.filter("is_total AND field_path = '.id'").first().distinct_estimate
    )
    assert abs(total_estimate - 60_000) <= 3000


def test_frequent_values(spark, lake, medium_lake):
    for lake_dir in (lake, medium_lake):
        schema, messages = load_table(lake_dir, "booking_messages")
        exact_counts = Counter(
            v for row in messages for v in slow.values(row, schema, StringType)
        )
        path_totals = Counter(path for path, _ in exact_counts.elements())
        result = profiles.approx_frequent_values(spark, lake_dir).collect()
        approx_counts = {(path, text): count for path, text, count in result}

        pii_paths = {path for path in path_totals if slow.is_personal(path)}
        frequencies = {
            key: n / path_totals[key[0]]
            for key, n in exact_counts.items()
            if key[0] not in pii_paths
        }
        assert {key for key in frequencies if frequencies[key] >= 0.05} <= set(
            approx_counts
        )
        assert set(approx_counts) <= {
            key for key in frequencies if frequencies[key] >= 0.04
        }
        assert all(
            abs(n - exact_counts[key]) <= 0.01 * path_totals[key[0]]
            for key, n in approx_counts.items()
        )


def test_sampled_fill_rates(spark, lake, medium_lake):
    for lake_dir in (lake, medium_lake):
        schema, rows = load_table(lake_dir, "booking_messages")
        messages = {row["msg_id"]: row for row in rows}.values()
        fill_counts = Counter(
            path for row in messages for path in dict(slow.values(row, schema))
        )
        result = profiles.sampled_fill_rates(spark, lake_dir).collect()

        (sample_size,) = {row.sample_size for row in result}
        assert (
            abs(sample_size - 0.1 * len(messages)) <= 1.5 * math.sqrt(len(messages)) + 1
        )
        estimates = {row.field_path: row.fill_estimate for row in result}
        assert set(estimates) <= set(fill_counts)
        for path, count in fill_counts.items():
            exact_rate = count / len(messages)
            tolerance = (
                5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
                + 5 / sample_size
            )
            assert abs(estimates.get(path, 0) - exact_rate) <= tolerance


def test_sampling_is_independent_of_partitioning_and_duplicates(spark, small_lake):
    ids_df = read_messages(spark, small_lake).select("msg_id")
    repartitioned_df = ids_df.union(ids_df).repartition(7)
    assert_same_rows(
        sample_records(repartitioned_df, "msg_id", 0.1),
        sample_records(ids_df, "msg_id", 0.1),
    )
