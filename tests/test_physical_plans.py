"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from lakecensus import Mode, inventory
from lakecensus.operators.field_records import first_value_records
from lakecensus.operators.personal_values import join_on_value
from lakecensus.operators.sampling import (
    select_first_non_null_rows,
    first_rows,
    leaf_samples,
)
from lakecensus.plans import (
    budgets,
    catalog,
    personal_values,
    profiles,
    rules,
    structure,
)
from lakecensus.sources.datasets import (
    limit_to_leading_files,
    read_dataset,
    write_dataset,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    session_settings,
    without_broadcasts,
)


def executed_plan(df):
    """Run the query and return its final physical plan, including any reuse applied by AQE."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan()


def columns_read(df):
    return " ".join(re.findall("ReadSchema: (.*)", physical_plan(df)))


@pytest.mark.parametrize(
    "plan",
    [
        personal_values.personal_value_spread,
        personal_values.subject_data_locator,
        profiles.approx_field_cardinality,
        profiles.field_profile,
        structure.flatten_leaf_values,
        structure.map_key_cap,
    ],
)
def test_nested_columns_are_scanned_once(spark, small_lake, plan):
    plan_text = executed_plan(plan(spark, small_lake)).toString()
    assert len(re.findall(r"FileScan parquet \[[^\]]*attrs#", plan_text)) == 1


@pytest.mark.parametrize(
    ("plan", "needed", "unneeded"),
    [
        (structure.map_key_discovery, "extras", "meal_codes"),
        (structure.leaf_samples, "meal_codes", "extras"),
        (structure.flatten_map_array, "contact_array", "remarks"),
        (profiles.approx_frequent_values, "country", "doc_num"),
        (budgets.bounded_sample, "remarks", "pax_array"),
        (catalog.exposure_rollup, "field_path", "sample_data"),
        (rules.pii_classify, "field_path", "sample_data"),
    ],
)
def test_unused_columns_are_pruned(spark, small_lake, plan, needed, unneeded):
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        read_schemas = columns_read(plan(spark, small_lake))
    assert needed in read_schemas and unneeded not in read_schemas


def test_row_groups_beyond_budget_are_skipped(spark, tmp_path):
    source_df = spark.range(0, 10_000, 1, 10).selectExpr("id", "string(id) AS text")
    write_dataset(source_df, "parquet", path := str(tmp_path / "data"))
    limited_df = first_rows(read_dataset(spark, "parquet", path), 100, "id")
    scan = executed_plan(limited_df).collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000


@pytest.mark.parametrize(
    "sample",
    [
        lambda df: leaf_samples(df, "id"),
        lambda df: inventory(df, order_by="id"),
        lambda df: inventory(df, order_by="id", mode=Mode.FULL),
    ],
)
def test_second_scan_of_large_table_prunes_already_sampled_columns(
    spark, tmp_path, sample
):
    source_df = spark.range(0, 9000, 1, 3).selectExpr(
        "nullif(id DIV 7, 3) AS id",
        "string(-id) AS early",
        "if(id >= 999, -id, NULL) AS tied",
        "array(struct(id AS a, if(id > 8000, id, NULL) AS b)) AS late",
        "CAST(NULL AS STRING) AS never",
    )
    write_dataset(source_df, "parquet", path := str(tmp_path / "data"))
    df = read_dataset(spark, "parquet", path)
    with without_broadcasts(spark):
        pruned_df = sample(df)
    first_scan, second_scan = (
        scan for scan in columns_read(pruned_df).split() if "never" in scan
    )
    assert "early" in first_scan and "early" not in second_scan
    assert_same_rows(pruned_df, sample(df))


@pytest.mark.parametrize("plan", [budgets.bounded_sample, structure.flatten_map_array])
def test_window_group_limit_is_applied_before_shuffle(spark, small_lake, plan):
    plan_text = executed_plan(plan(spark, small_lake)).toString()
    assert re.search("WindowGroupLimit .* Partial", plan_text)


@pytest.mark.parametrize("file_type", ["avro", "parquet"])
def test_scan_order_budget_reads_only_leading_files(spark, tmp_path, file_type):
    write_dataset(spark.range(0, 200, 1, 20), file_type, path := str(tmp_path / "a b%"))
    limited_df = limit_to_leading_files(read_dataset(spark, file_type, path), 15)
    assert limited_df.count() == 20 and limited_df.rdd.getNumPartitions() <= 2


def test_grouped_inventory_sorts_only_first_non_null_rows(spark):
    df = spark.range(5000).selectExpr(
        "nullif(id, 4000) AS id",
        "id % 3 AS feed",
        "if(id > 900, map('k', id), NULL) AS late",
    )
    with without_broadcasts(spark):
        selected_ids = {
            row.id for row in select_first_non_null_rows(df, ["feed"], "id").collect()
        }
        records_df = first_value_records(df, "id", ["feed"])
    assert selected_ids == {None, 0, 1, 2, 901, 902, 903}
    assert re.search("SortAggregate.*LeftSemi", physical_plan(records_df), re.DOTALL)
    assert_same_rows(records_df, first_value_records(df, "id", ["feed"]))


def test_join_on_value_splits_hot_key_across_partitions(spark):
    source_df, target_df = (
        spark.range(700).selectExpr(
            f"id AS {side}_path", "if(id < 699, 'hot', 'cold') AS value"
        )
        for side in ("source", "target")
    )
    with without_broadcasts(spark):
        pairs_df = join_on_value(source_df, target_df).selectExpr(
            "spark_partition_id() AS task"
        )
        counts = [row["count"] for row in pairs_df.groupBy("task").count().collect()]
    assert sum(counts) == 699 * 699 + 1 and max(counts) < sum(counts) / 2
