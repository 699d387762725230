"""Erase former members' bookings and check-ins from date-partitioned tables.

The rows to delete are derived from rows that are also deleted, so they cannot be recomputed after
a partial run. Each erasure therefore first stages its full result in a journal: the retained rows
of each affected partition, and the counts. It then overwrites those partitions idempotently.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, to_date, when

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.sql_text import quote
from lakecensus.operators.flatten import SCALAR_TYPES, personal_value_count
from lakecensus.operators.frames import union_all
from lakecensus.operators.partitioning import join_lookup
from lakecensus.sources import files
from lakecensus.sources.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

DAY_COLUMN = "stored_day"
ERASED_COLUMN = "_erased"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Tables = Mapping[str, DataFrame]


def write_partitioned_by_day(df: DataFrame, time_column: str, path: str) -> None:
    """Write a new table partitioned by the date of ``time_column``; nulls share one partition."""
    dated_df = df.withColumn(DAY_COLUMN, to_date(quote(time_column)))
    dated_df.hint("rebalance", DAY_COLUMN).write.partitionBy(DAY_COLUMN).parquet(path)
    if not files.list_names(df.sparkSession, path):
        _write_empty_partition(df, path, None)


def mark_former_members(tables: Tables, members: DataFrame) -> Tables:
    """Add the ``ERASED_COLUMN`` flag to ``booking_messages`` and ``checkin_records``.

    A former member is a ``member_id`` missing from ``members``. Their messages are flagged, as are
    any check-ins and messages with a null ``member_id`` that share a non-empty ``record_locator``
    with those messages.
    """
    current_members_df = members.selectExpr("member_id", "true AS _current").distinct()
    messages_df = join_lookup(
        tables["booking_messages"], current_members_df, ["member_id"], "left"
    )
    is_former = "member_id IS NOT NULL AND _current IS NULL"
    locators_df = messages_df.filter(f"{is_former} AND record_locator != ''").select(
        "record_locator"
    )
    locators_df = materialize(
        locators_df.distinct().withColumn("_theirs", lit(True)), "locators"
    )

    def flag_rows(df: DataFrame, condition: str) -> DataFrame:
        joined_df = join_lookup(df, locators_df, ["record_locator"], "left")
        return joined_df.withColumn(ERASED_COLUMN, expr(f"({condition}) IS TRUE")).drop(
            "_current", "_theirs"
        )

    return {
        "booking_messages": flag_rows(
            messages_df, f"{is_former} OR (member_id IS NULL AND _theirs)"
        ),
        "checkin_records": flag_rows(tables["checkin_records"], "_theirs"),
    }


def erase(
    spark: SparkSession,
    paths: Mapping[str, str],
    mark: Callable[[Tables], Tables],
    journal: str,
    keywords: Keywords = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Delete the rows that ``mark`` flags in ``ERASED_COLUMN`` from the named tables at ``paths``.

    Partitions without flagged rows are not rewritten. Returns counts per table and day of erased
    rows, rows read back afterwards and erased personal values, and saves them in ``journal`` as
    this erasure's audit ``record``. If the journal's last erasure was interrupted, it is resumed
    instead; nothing else may write to the tables in the meantime.
    """
    previous_runs = files.list_names(spark, journal)
    num_completed = sum(
        files.exists(spark, f"{journal}/{name}/record") for name in previous_runs
    )
    run_dir = f"{journal}/erasure-{num_completed + 1:06d}"
    is_resumed = files.exists(spark, f"{run_dir}/plan")
    if not is_resumed:
        staging_dir = files.make_unique_folder(
            spark, run_dir, "outcome", temporary=False
        )
        with scratch_scope(spark):
            reader = spark.read.option("mergeSchema", True)
            tables = {name: reader.parquet(path) for name, path in paths.items()}
            for name, flagged_df in mark(tables).items():
                columns = [
                    quote(column) for column in tables[name].drop(DAY_COLUMN).columns
                ]
                df = flagged_df.select(
                    *columns, col(DAY_COLUMN).cast("date"), ERASED_COLUMN
                )
                _write_erasure_result(df, f"{staging_dir}/{name}", keywords)
        files.create_text(spark, f"{run_dir}/plan", posixpath.basename(staging_dir))

    result_dir = f"{run_dir}/{files.read_text(spark, f'{run_dir}/plan')}"
    audit_dfs = [
        _apply_outcome(spark, f"{result_dir}/{n}", path).select(
            lit(n).alias("table_name"), "*"
        )
        for n, path in paths.items()
    ]
    audit_staging_dir = files.make_unique_folder(
        spark, run_dir, "_record", temporary=False
    )
    union_all(audit_dfs).write.mode("append").parquet(audit_staging_dir)
    files.move(spark, audit_staging_dir, f"{run_dir}/record")
    if is_resumed:
        logger.warning(
            "%s holds a stopped run's copies of kept rows and can be deleted", run_dir
        )
    else:
        files.remove(spark, staging_dir)
    return spark.read.parquet(f"{run_dir}/record")


def _write_erasure_result(
    flagged_df: DataFrame, folder: str, keywords: Keywords
) -> None:
    data_df = flagged_df.drop(DAY_COLUMN, ERASED_COLUMN)
    pii_count = when(
        col(ERASED_COLUMN), personal_value_count(data_df.schema, keywords, SCALAR_TYPES)
    )
    flagged_df.groupBy(DAY_COLUMN).agg(
        count("*").alias("rows"),
        count_if(ERASED_COLUMN).alias("erased_rows"),
        F.sum(pii_count.otherwise(0)).alias("erased_personal_values"),
    ).write.parquet(f"{folder}/days")

    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(DAY_COLUMN).alias("_day")
    affected_days_df = flagged_df.sparkSession.read.parquet(f"{folder}/days").filter(
        "erased_rows > 0"
    )
    retained_df = flagged_df.filter(~col(ERASED_COLUMN)).select("*", join_key)
    retained_df = join_lookup(retained_df, affected_days_df.select(join_key), ["_day"])
    retained_df.drop("_day", ERASED_COLUMN).write.parquet(f"{folder}/kept")


def _apply_outcome(spark: SparkSession, folder: str, path: str) -> DataFrame:
    stats_df, retained_df = (
        spark.read.parquet(f"{folder}/{subdir}") for subdir in ("days", "kept")
    )
    writer = retained_df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        DAY_COLUMN
    )
    writer.mode("overwrite").parquet(path)
    for empty_partition in stats_df.filter("erased_rows = rows").toLocalIterator():
        _write_empty_partition(
            retained_df.drop(DAY_COLUMN), path, empty_partition[DAY_COLUMN]
        )

    counts_df = (
        spark.read.schema(retained_df.schema)
        .parquet(path)
        .groupBy(col(DAY_COLUMN).alias("day"))
        .count()
    )
    return stats_df.join(counts_df, expr(f"{DAY_COLUMN} <=> day"), "left").selectExpr(
        DAY_COLUMN,
        "erased_rows",
        "coalesce(count, 0) AS kept_rows",
        "erased_personal_values",
    )


def _write_empty_partition(schema_df: DataFrame, path: str, day: object) -> None:
    """Write an empty partition directly, since partitioned writes skip partitions with no rows."""
    schema_df.limit(0).write.mode("overwrite").parquet(
        f"{path}/{DAY_COLUMN}={day or _NULL_PARTITION}"
    )
