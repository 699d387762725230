"""Estimate a DataFrame's size and read cost from its query plan, without executing it."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to decide whether to broadcast."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_threshold_bytes(df.sparkSession)


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Return whether the combined inputs fit the broadcast threshold, making key skew harmless."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return input_bytes <= broadcast_threshold_bytes(df.sparkSession)


def is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only projects and filters Parquet, making a pruned rescan cheap."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter") and node.deterministic():
        node = node.child()
    return (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return _bytes_setting(spark, "spark.sql.files.maxPartitionBytes")


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the session's broadcast threshold, which is negative if auto-broadcast is disabled."""
    return _bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def _bytes_setting(spark: SparkSession, key: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)([bkmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
