"""Tests that skew-aware joins and rankings match standard Spark results while splitting hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, expr, row_number, spark_partition_id

from lakecensus.operators import partitioning
from lakecensus.operators.partitioning import (
    join_lookup,
    top_n_per_group,
    add_row_numbers,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    session_settings,
    without_broadcasts,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN int(id % 97) END AS key"
    )
    return spark.range(0, 4000, 1, 8).selectExpr(key_expr, "id * 7919 % 4001 AS id")


@pytest.fixture
def lookup(spark):
    return spark.range(80).selectExpr("id AS key", "-id AS found")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, lookup, how):
    with without_broadcasts(spark):
        joined_df = join_lookup(skewed, lookup, ["key"], how)
        assert "_lane" in physical_plan(joined_df)
        assert_same_rows(joined_df, skewed.join(lookup, "key", how))


def test_salted_join_splits_hot_key_across_partitions(spark, skewed, lookup):
    with without_broadcasts(spark), session_settings(spark, NO_COALESCE_CONF):
        joined_df = join_lookup(skewed, lookup, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        assert len({row.task for row in joined_df.collect() if row.key == 0}) >= 3


def test_lookup_with_overestimated_size_is_broadcast(spark, skewed):
    totals_df = spark.range(3_000_000).groupBy(expr("id % 50 AS key")).count()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        joined_df = join_lookup(skewed, totals_df, ["key"])
        assert "BroadcastHashJoin" in physical_plan(
            joined_df
        ) and "_lane" not in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(totals_df, "key"))


def test_small_lookup_is_broadcast(skewed, lookup):
    plan = physical_plan(join_lookup(skewed, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "_lane" not in plan


@pytest.mark.parametrize("limit", [1, 30, 1500])
def test_top_n_per_group_matches_window_ranking(spark, skewed, limit, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    ranked_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    with without_broadcasts(spark):
        top_n_df = top_n_per_group(skewed, ["key"], ["id"], limit, "n")
    assert "_lane" in physical_plan(top_n_df)
    assert_same_rows(top_n_df, ranked_df.filter(col("n") <= limit))


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_are_consecutive_across_range_partitions(spark, skewed, keys):
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*keys).orderBy("id"))
    )
    with without_broadcasts(spark), session_settings(spark, NO_COALESCE_CONF):
        assert_same_rows(add_row_numbers(skewed, keys, ["id"], "n"), expected_df)
