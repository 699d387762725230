"""Validation and reconciliation of the manually maintained dataset register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, when

from lakecensus.functions.sql_text import literal
from lakecensus.operators.partitioning import join_lookup
from lakecensus.sources.datasets import FILE_TYPES

_KNOWN_FORMAT = "file_type IN (" + ", ".join(map(literal, FILE_TYPES)) + ")"
_HAS_PATH = "trim(modelled_path) != ''"

# Validation checks as (problem, effect on the run, offending column, failure condition).
_PROBLEMS = (
    ("bad_format", "abort", "file_type", f"({_KNOWN_FORMAT}) IS NOT TRUE"),
    ("no_path", "skip", "modelled_path", f"({_HAS_PATH}) IS NOT TRUE"),
    ("bad_budget", "skip", "records_to_scan", "(records_to_scan >= 0) IS NOT TRUE"),
    ("zero_budget", "warn", "records_to_scan", "records_to_scan = 0"),
    ("repeated_path", "warn", "modelled_path", "dataset_id > first_with_path"),
)


def validate_entries(register: DataFrame) -> DataFrame:
    """Return one row per entry and ``problem``, with its ``effect`` and the value ``found``."""
    duplicate_paths = (
        register.filter(_HAS_PATH)
        .groupBy("modelled_path")
        .agg(F.min("dataset_id").alias("first_with_path"), count("*").alias("entries"))
        .filter("entries > 1")
    )
    checks = ", ".join(
        f"'{problem}', '{effect}', CAST({column} AS STRING), {condition}"
        for problem, effect, column, condition in _PROBLEMS
    )
    stack_sql = (
        f"stack({len(_PROBLEMS)}, {checks}) AS (problem, effect, found, applies)"
    )
    return (
        join_lookup(register, duplicate_paths, ["modelled_path"], "left")
        .selectExpr("dataset_id", stack_sql)
        .filter("applies")
        .drop("applies")
    )


def reconcile_with_catalog(
    register: DataFrame, catalog: DataFrame, stale_days: int
) -> DataFrame:
    """Summarize each dataset's scans and ``status``: unregistered, never_scanned, stale or fresh.

    Age is relative to the catalog's latest scan, not the current time, so reruns are reproducible.
    """
    scan_stats = catalog.groupBy("dataset_id").agg(
        count_distinct("scanned_at").alias("scans"),
        F.max("scanned_at").alias("last_scan"),
    )
    latest_scan_date = catalog.agg(F.max("scanned_at").cast("date")).scalar()
    status = (
        when(col("registered").isNull(), "unregistered")
        .when(col("last_scan").isNull(), "never_scanned")
        .when(col("age_days") > stale_days, "stale")
        .otherwise("fresh")
    )
    return (
        register.selectExpr("dataset_id", "source_system", "true AS registered")
        .join(scan_stats, "dataset_id", "full")
        .fillna(0, ["scans"])
        .withColumn(
            "age_days", datediff(latest_scan_date, col("last_scan").cast("date"))
        )
        .withColumn("status", status)
        .drop("registered")
    )
