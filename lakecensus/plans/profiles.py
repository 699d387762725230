"""Completeness and value distribution profiles for booking message fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.operators import profiles
from lakecensus.operators.partitioning import repartition_small_input
from lakecensus.plans.tables import read_distinct_messages, read_messages

LENGTH_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TYPICAL_SHARE = 0.05
TYPICAL_SHARE_TOLERANCE = 0.01
SAMPLE_PROBABILITY = 0.1


def field_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute exact counts of values, messages, distinct values and blanks per field path."""
    profile = profiles.profile_fields(read_distinct_messages(spark, lake_dir))
    return profile.withColumnRenamed("records", "messages")


def approx_field_cardinality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate cardinality per path and source system to distinguish identifiers from codes."""
    messages = repartition_small_input(read_messages(spark, lake_dir))
    return profiles.estimate_cardinality(messages, "source_system").selectExpr(
        "if(is_total, 'lake', 'system') AS grain", "* EXCEPT (is_total)"
    )


def approx_length_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate length quantiles per path to detect free text that name rules cannot classify."""
    messages = repartition_small_input(read_messages(spark, lake_dir))
    return profiles.length_quantiles(messages, LENGTH_QUANTILES)


def approx_frequent_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate which values have a frequency of at least 5% in each unflagged path."""
    messages = repartition_small_input(read_messages(spark, lake_dir))
    return profiles.frequent_values(messages, TYPICAL_SHARE, TYPICAL_SHARE_TOLERANCE)


def sampled_fill_rates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate each path's fill rate from a reproducible 10% random sample of the messages."""
    sample = profiles.sample_records(
        read_messages(spark, lake_dir), "msg_id", SAMPLE_PROBABILITY
    )
    return profiles.fill_rates(sample).selectExpr(
        "field_path", "all_records AS sample_size", "fill_rate AS fill_estimate"
    )
