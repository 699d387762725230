"""Plans that parse JSON payloads and registered Avro schemas embedded in string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.operators.json_columns import inventory_json
from lakecensus.operators.schema_registry import (
    parse_schemas,
    schema_fields,
    version_changes,
)
from lakecensus.plans.tables import read_table
from lakecensus.sources.workspace import output_folder


def json_payload_inventory(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inventory the fields in kiosk payloads and quarantine payloads that are not JSON objects."""
    checkins = read_table(spark, lake_dir, "checkin_records")
    fields, rejected = inventory_json(checkins, "checkin_id", "kiosk_payload")
    _quarantine(rejected, output_dir or output_folder(spark, "payloads"))
    return fields


def schema_text_flatten(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten registered schemas into fields with personal data flags; quarantine invalid ones."""
    valid, rejected = parse_schemas(read_table(spark, lake_dir, "schema_versions"))
    _quarantine(rejected, output_dir or output_folder(spark, "schemas"))
    return schema_fields(valid)


def schema_version_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each schema version's changes, to catch new personal data fields at registration."""
    return version_changes(
        parse_schemas(read_table(spark, lake_dir, "schema_versions")).usable
    )


def _quarantine(rejected: DataFrame, folder: str) -> None:
    rejected.hint("rebalance").write.mode("overwrite").parquet(f"{folder}/quarantine")
