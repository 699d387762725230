"""Track schema changes in each dataset across scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    desc,
    expr,
    lead,
    sort_array,
    when,
)

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.types import is_assessed
from lakecensus.operators.catalog import FIELD_KEY, SCAN_KEY
from lakecensus.operators.partitioning import (
    join_lookup,
    top_n_per_group,
    add_row_numbers,
)


def change_kind(old_col: str, new_col: str) -> Column:
    """Classify differing columns as ``added``, ``removed`` or ``retyped``; null means absent."""
    return (
        when(col(old_col).isNull(), "added")
        .when(col(new_col).isNull(), "removed")
        .otherwise("retyped")
        .alias("change_kind")
    )


def field_validity_periods(
    catalog: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return one row per field and run of consecutive scans that contain it.

    ``valid_to`` is null for current fields. Each record defines an interval from its scan to the
    next. Boundaries shared by adjacent intervals cancel out, leaving only the start and end of
    each run to be paired.
    """
    scans = add_row_numbers(
        _distinct_scans(catalog), ["dataset_id"], ["scanned_at"], "scan_no"
    )
    next_scans = scans.selectExpr(
        "dataset_id", "scan_no - 1 AS scan_no", "scanned_at AS next_scan"
    )
    scans = scans.join(next_scans, ["dataset_id", "scan_no"], "left")

    boundaries_sql = (
        "stack(2, true, scan_no, scanned_at, false, scan_no + 1, next_scan)"
    )
    window = Window.partitionBy(*FIELD_KEY).orderBy("scan_no")
    return (
        join_lookup(catalog, scans, SCAN_KEY)
        .selectExpr(*FIELD_KEY, f"{boundaries_sql} AS (opens, scan_no, time)")
        .groupBy(*FIELD_KEY, "scan_no", "time")
        .agg(expr("int(bool_or(opens)) - int(bool_or(NOT opens)) AS balance"))
        .filter("balance != 0")
        .select(
            *FIELD_KEY,
            "balance",
            col("time").alias("valid_from"),
            lead("time").over(window).alias("valid_to"),
            (lead("scan_no").over(window) - col("scan_no")).cast("int").alias("scans"),
        )
        .filter("balance > 0")
        .drop("balance")
        .withColumn("personal_data", keywords.path_flag())
    )


def latest_changes(
    catalog: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Return paths whose types differ in a dataset's last two scans, with old and new flags."""
    last_two_scans = (
        top_n_per_group(
            _distinct_scans(catalog), ["dataset_id"], [desc("scanned_at")], 2, "age"
        )
        .groupBy("dataset_id")
        .agg(F.min("scanned_at").alias("old"), F.max("scanned_at").alias("new"))
        .filter("old < new")
        .unpivot("dataset_id", ["old", "new"], "side", "scanned_at")
    )

    def summarize_types(side: str) -> list[Column]:
        in_scan = col("side") == side
        types = sort_array(collect_set(when(in_scan, col("data_type"))))
        return [
            when(bool_or(in_scan), array_join(types, "|")).alias(f"{side}_types"),
            bool_or(when(in_scan, is_assessed())).alias(f"{side}_assessed"),
        ]

    def build_flag(side: str) -> Column:
        assessed = col(f"{side}_assessed")
        return (
            when(assessed, keywords.path_flag())
            .when(~assessed, "-")
            .alias(f"{side}_flag")
        )

    return (
        join_lookup(catalog, last_two_scans, SCAN_KEY)
        .groupBy("dataset_id", "field_path")
        .agg(*summarize_types("old"), *summarize_types("new"))
        .filter("old_types IS DISTINCT FROM new_types")
        .select(
            "dataset_id",
            "field_path",
            change_kind("old_types", "new_types"),
            "old_types",
            "new_types",
            build_flag("old"),
            build_flag("new"),
        )
    )


def _distinct_scans(catalog: DataFrame) -> DataFrame:
    return catalog.select(*SCAN_KEY).distinct()
