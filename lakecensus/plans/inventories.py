"""Plans that build field inventories for individual datasets and DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.jobs.daily_inventory import DailyInventory
from lakecensus.jobs.dataset_scan import inventory_dataset
from lakecensus.jobs.manifest import Dataset
from lakecensus.operators.field_records import first_value_records
from lakecensus.operators.frames import union_all
from lakecensus.operators.inventory import Labels, Mode, inventory
from lakecensus.operators.sampling import first_rows
from lakecensus.plans.manifests import export_as_avro, full_scan_datasets
from lakecensus.plans.tables import (
    DATASETS,
    FEED,
    read_messages,
    read_table,
    table_path,
)
from lakecensus.sources.workspace import output_folder, scratch_folder

ROW_BUDGET = 100
FRAME_ROW_BUDGET = 1000


def parquet_dataset_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the booking messages by path and inventory the first 100 rows."""
    labels = Labels("sat_booking", "Booking", "booking_messages", "ZORVA")
    path = table_path(lake_dir, "booking_messages")
    return inventory_dataset(spark, Dataset("parquet", labels, ROW_BUDGET, path))


def avro_dataset_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export loyalty members and flight holds as Avro, and inventory the first 100 rows of each."""

    def export_dataset(table: str) -> Dataset:
        labels = Labels(table, "export", f"{table}.avro", "lake")
        return Dataset(
            "avro", labels, ROW_BUDGET, export_as_avro(spark, lake_dir, table)
        )

    tables = ("loyalty_members", "flight_holds")
    return union_all(
        inventory_dataset(spark, export_dataset(table)) for table in tables
    )


def lake_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the union of the first-value inventories of all four datasets, with no row limit."""
    datasets = full_scan_datasets(lake_dir, DATASETS)
    return union_all(inventory_dataset(spark, dataset) for dataset in datasets)


def frame_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Inventory an unsaved DataFrame of booking messages joined to their loyalty members."""
    passengers = read_table(spark, lake_dir, "loyalty_members").selectExpr(
        "member_id", "struct(first_name, birth_date, passport, phone) AS passenger"
    )
    # The join yields exactly one row per message, so the row limit can be applied before it.
    messages = read_messages(spark, lake_dir).select(
        "msg_id", "member_id", "contact_array"
    )
    joined = first_rows(messages, FRAME_ROW_BUDGET, "msg_id").join(
        passengers, "member_id", "left"
    )
    return inventory(
        joined.select("msg_id", "contact_array", "passenger"),
        Labels(satellite_table="booked_members"),
        budget=FRAME_ROW_BUDGET,
        order_by="msg_id",
    )


def feed_field_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List each feed's fields, based on the first non-null value of each column."""
    records = first_value_records(read_messages(spark, lake_dir), "msg_id", FEED)
    return records.select(*FEED, "name", "sample_data", "data_type")


def all_type_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Build a full inventory of the check-ins, covering every type, array and map key."""
    checkins = read_table(spark, lake_dir, "checkin_records")
    return (
        inventory(checkins, order_by="checkin_id", mode=Mode.FULL)
        .select("name", "DATA_TYPE", "SAMPLE_DATA", "PERSONAL_DATA")
        .toDF("name", "data_type", "sample_data", "personal_data")
    )


def daily_partition_inventory(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition messages by ingest day, inventory each day, then reprocess only the earliest."""
    messages = read_messages(spark, lake_dir)
    job = DailyInventory(
        spark,
        messages.schema,
        "msg_id",
        data_path=scratch_folder(spark, "messages-by-day"),
        inventory_path=output_dir or output_folder(spark, "daily-inventory"),
    )
    job.land(messages, "ingest_ts")
    job.build()
    if days := job.days():
        job.build(days[0])
    return job.read()
