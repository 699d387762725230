"""Plans over the field catalog and dataset register: exposure, history and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.operators import catalog, dictionary, history, register
from lakecensus.plans.tables import read_catalog, read_register

STALE_AFTER_DAYS = 30


def exposure_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count personal data fields and affected datasets per feed, per source system and overall."""
    return catalog.summarize_exposure(
        read_catalog(spark, lake_dir), read_register(spark, lake_dir)
    )


def container_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count personal leaf fields per struct, array and map, as access is granted at that level."""
    return catalog.container_contents(read_catalog(spark, lake_dir))


def id_key_path_collapse(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Collapse identifiers in field paths to wildcards, since they leak and bloat the catalog."""
    return catalog.collapse_identifier_paths(read_catalog(spark, lake_dir))


def field_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return validity periods per dataset and field, showing what personal data was stored when."""
    return history.field_validity_periods(read_catalog(spark, lake_dir))


def schema_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the fields added, removed or changed in type between each dataset's last two scans."""
    return history.latest_changes(read_catalog(spark, lake_dir))


def attribute_dictionary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Build a data dictionary with the most common spelling and type of each attribute."""
    return dictionary.describe_terms(read_catalog(spark, lake_dir))


def type_conflicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find fields whose type differs from their attribute's majority type across the lake."""
    return dictionary.find_type_outliers(read_catalog(spark, lake_dir))


def manifest_validation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the register entries that would abort a run, be skipped, or warrant a warning."""
    return register.validate_entries(read_register(spark, lake_dir))


def scan_coverage(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Classify datasets as fresh, stale, never scanned, or scanned but no longer registered."""
    return register.reconcile_with_catalog(
        read_register(spark, lake_dir), read_catalog(spark, lake_dir), STALE_AFTER_DAYS
    )
