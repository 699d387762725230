"""Names, schemas and readers for the data lake tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from lakecensus.functions.sql_text import literal
from lakecensus.operators.frames import union_all
from lakecensus.operators.partitioning import deduplicate_by_key
from lakecensus.sources.datasets import read_dataset

# The datasets to inventory. The first column of each is its sort and deduplication key.
DATASETS = ("booking_messages", "loyalty_members", "flight_holds", "checkin_records")
CUSTOMER_DATASETS = ("booking_messages", "loyalty_members")
# The composite key that identifies a booking message's feed.
FEED = ("source_system", "message_type")

# The metadata tables have fixed schemas. Declaring them avoids inference from Parquet footers.
_LAYOUTS = {
    "field_catalog": """
        record_id BIGINT, dataset_id BIGINT, scanned_at TIMESTAMP_NTZ, field_path STRING,
        parent_name STRING, sample_data STRING, data_type STRING""",
    "lake_datasets": """
        dataset_id BIGINT, file_type STRING, modelled_path STRING, satellite_table STRING,
        message_type STRING, source_system STRING, records_to_scan INT""",
    "field_reviews": """
        review_id BIGINT, dataset_id BIGINT, field_path STRING, is_personal BOOLEAN,
        reviewed_at TIMESTAMP_NTZ""",
    "schema_versions": "schema_id BIGINT, topic_name STRING, version_no INT, schema_json STRING",
    "keyword_sets": "set_name STRING, prfx_set STRING, sfx_set STRING, par_att_set STRING",
}


def table_path(lake_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{lake_dir}/{name}.parquet"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Read a table, using the declared schema for metadata tables and inferring it otherwise."""
    path = table_path(lake_dir, name)
    if name in _LAYOUTS:
        return spark.read.schema(_LAYOUTS[name]).parquet(path)
    return read_dataset(spark, "parquet", path, merge_schemas=False)


def read_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the raw booking messages, including duplicate deliveries."""
    return read_table(spark, lake_dir, "booking_messages")


def read_distinct_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the booking messages, deduplicated by ``msg_id``."""
    return deduplicate_by_key(read_messages(spark, lake_dir), ["msg_id"])


def read_catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the field catalog, with one row per field observed in each scan."""
    return read_table(spark, lake_dir, "field_catalog")


def read_register(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the dataset registry, with one row per dataset."""
    return read_table(spark, lake_dir, "lake_datasets")


def read_reviews(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Read the field reviews, with one row per steward verdict."""
    return read_table(spark, lake_dir, "field_reviews")


def for_each_table(
    spark: SparkSession,
    lake_dir: str,
    table_names: Iterable[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``operator`` to each table and union the results, prepending ``table_name``."""
    results = (
        (name, operator(read_table(spark, lake_dir, name))) for name in table_names
    )
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "*") for name, df in results
    )
