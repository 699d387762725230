"""Declared schemas and observed structure of the nested datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.functions.keywords import DEFAULT_KEYWORDS
from lakecensus.operators import flatten, map_keys, sampling, structure
from lakecensus.plans.tables import (
    CUSTOMER_DATASETS,
    DATASETS,
    FEED,
    for_each_table,
    read_distinct_messages,
    read_messages,
)

LISTED_KEYS_PER_MAP = 50


def schema_flatten(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List every schema field of the four datasets depth-first, with its parent and type label."""
    return for_each_table(spark, lake_dir, DATASETS, structure.declared_fields)


def unsupported_fields(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Report the completeness of fields that a first-value inventory omits due to their type."""
    return for_each_table(spark, lake_dir, DATASETS, structure.left_out_fields)


def all_null_fields(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find fields that are always null in a feed and so expose no data even if flagged."""
    fields = structure.never_filled_fields(read_messages(spark, lake_dir), FEED)
    return fields.withColumnRenamed("group_rows", "feed_rows")


def flatten_leaf_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Flatten messages to one row per leaf value, with its path, array positions and flag."""
    values = flatten.leaf_values_with_positions(
        read_distinct_messages(spark, lake_dir), ["msg_id"]
    )
    return values.withColumn("personal_data", DEFAULT_KEYWORDS.path_flag())


def flatten_map_array(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge each message's contact maps, keeping the last value for each key."""
    messages = read_distinct_messages(spark, lake_dir)
    merged = flatten.merge_map_array(messages, "contact_array", ["msg_id"])
    return merged.withColumn("personal_data", DEFAULT_KEYWORDS.path_flag())


def leaf_samples(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return every leaf field in the message and member schemas with its first value."""
    return for_each_table(
        spark,
        lake_dir,
        CUSTOMER_DATASETS,
        lambda df: sampling.leaf_samples(df, df.columns[0]),
    )


def map_key_discovery(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List every map key in the message and member tables, with a sample value and flag."""
    return for_each_table(
        spark,
        lake_dir,
        CUSTOMER_DATASETS,
        lambda df: map_keys.discover_map_keys(df, df.columns[0]),
    )


def map_key_cap(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the 50 most frequent keys of each message and member map, marking truncated lists."""

    def get_top_keys(df: DataFrame) -> DataFrame:
        return map_keys.top_map_keys(df, df.columns[0], LISTED_KEYS_PER_MAP)

    return for_each_table(spark, lake_dir, CUSTOMER_DATASETS, get_top_keys)
