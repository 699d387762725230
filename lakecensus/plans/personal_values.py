"""Plans that detect personal data in booking messages by inspecting field values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.operators import personal_values
from lakecensus.operators.partitioning import repartition_small_input
from lakecensus.plans.tables import read_distinct_messages, read_messages, read_table


def value_pattern_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find paths containing emails or phone numbers; flag N marks those missed by name matching."""
    return personal_values.count_contact_patterns(
        read_distinct_messages(spark, lake_dir)
    )


def personal_value_spread(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find unflagged booking paths that share values with flagged member paths."""
    matches = personal_values.find_copied_personal_values(
        source=read_table(spark, lake_dir, "loyalty_members"),
        target=repartition_small_input(read_messages(spark, lake_dir)),
    )
    return matches.withColumnsRenamed(
        {
            "source_path": "member_path",
            "target_path": "booking_path",
            "target_values": "booking_values",
        }
    )


def subject_data_locator(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find the booking paths containing each member's email, for subject access requests."""
    matches = personal_values.locate_subjects(
        subjects=read_table(spark, lake_dir, "loyalty_members"),
        subject_id="member_id",
        address="login_email",
        records=repartition_small_input(read_messages(spark, lake_dir)),
        record_id="msg_id",
        received_at="ingest_ts",
    )
    return matches.withColumnsRenamed(
        {
            "records": "messages",
            "first_id": "first_msg_id",
            "last_received": "last_ingest_ts",
        }
    )
