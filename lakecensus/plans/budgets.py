"""Plans that sample within a row budget (row limit) and measure the resulting field coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.operators.budgets import (
    find_unsampled_paths,
    budget_coverage,
    column_anchors,
)
from lakecensus.operators.sampling import first_rows_per_group
from lakecensus.plans.inventories import ROW_BUDGET
from lakecensus.plans.tables import (
    CUSTOMER_DATASETS,
    FEED,
    for_each_table,
    read_messages,
)

CANDIDATE_BUDGETS = (1, 10, 100, 1000, 10000)


def bounded_sample(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return a deterministic sample consisting of the first 100 messages per office."""
    output_cols = ["msg_id", "record_locator", "ingest_ts", "remarks"]
    messages = read_messages(spark, lake_dir)
    sample = first_rows_per_group(messages, ["office_code"], "msg_id", ROW_BUDGET)
    return sample.select("office_code", "row_no", *output_cols)


def first_non_null(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find the first message with a value per office and column, and the row budget to reach it."""
    anchors = column_anchors(read_messages(spark, lake_dir), "msg_id", ["office_code"])
    return anchors.withColumnRenamed("anchor_id", "anchor_msg_id")


def row_budget_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count the paths found in each feed's first 1, 10, 100, 1000 and 10000 messages."""
    return budget_coverage(
        read_messages(spark, lake_dir), "msg_id", FEED, CANDIDATE_BUDGETS
    )


def sample_blind_spots(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find populated message and member paths that get no sample value from the first 100 rows."""
    return for_each_table(
        spark,
        lake_dir,
        CUSTOMER_DATASETS,
        lambda df: find_unsampled_paths(df, df.columns[0], ROW_BUDGET),
    )
