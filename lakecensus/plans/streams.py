"""Streaming jobs backfilled from the stored tables.

Each plan starts a job in a new ``output_dir`` and returns its result once the backfill completes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakecensus.plans.tables import read_register, read_table, table_path
from lakecensus.sources.workspace import output_folder
from lakecensus.streaming.catalog import DatasetStatus, NewFieldAlerts
from lakecensus.streaming.job import StreamJob, backfill
from lakecensus.streaming.records import DailyPersonalCounts, LiveInventory

_SCAN_COLUMNS = ("dataset_id", "scanned_at", "field_path", "data_type")


def stream_inventory(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each source system's paths and first samples as messages arrive."""
    folder = output_dir or output_folder(spark, "live-inventory")
    job = LiveInventory(spark, folder, "msg_id", "source_system")
    return _backfill_table(job, lake_dir, "booking_messages")


def stream_daily_personal_counts(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the personal data ingested per event day and source system."""
    folder = output_dir or output_folder(spark, "daily-personal-counts")
    job = DailyPersonalCounts(spark, folder, "msg_id", "event_ts", "source_system")
    return _backfill_table(job, lake_dir, "booking_messages")


def stream_new_field_alerts(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert the first time each personal data field appears in a dataset."""
    folder = output_dir or output_folder(spark, "new-field-alerts")
    job = NewFieldAlerts(spark, folder, read_register(spark, lake_dir))
    return _backfill_table(job, lake_dir, "field_catalog", _SCAN_COLUMNS)


def stream_catalog_current(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return field counts from each dataset's latest scan, even if scans arrive out of order."""
    job = DatasetStatus(spark, output_dir or output_folder(spark, "dataset-status"))
    return _backfill_table(job, lake_dir, "field_catalog", _SCAN_COLUMNS)


def _backfill_table(
    job: StreamJob, lake_dir: str, table: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    schema = read_table(job.spark, lake_dir, table).select(*columns).schema
    return backfill(job, table_path(lake_dir, table), schema)
