"""Lake-wide CSV reports generated from manifests and the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.functions.keywords import Keywords
from lakecensus.jobs.lake_report import LakeReport, run_manifest
from lakecensus.jobs.manifest import Manifest, load_manifest, save_manifest
from lakecensus.operators.catalog import catalog_report, masked_fields
from lakecensus.operators.inventory import REPORT_COLUMNS
from lakecensus.plans.manifests import (
    full_report_manifest,
    scheduled_datasets,
    full_scan_datasets,
)
from lakecensus.plans.tables import read_catalog, read_register
from lakecensus.sources.csv_report import read_csv, write_csv_folders, write_joined_csv
from lakecensus.sources.workspace import materialize, output_folder, scratch_folder

# Flat tables that other teams share in the lake, and keywords tuned to their column names.
SHARED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)
SHARED_KEYWORDS = Keywords.parse("c_,s_,user,cust", "nam,user_id,custkey", None)

EXPORT_DELIMITER = ";"


def lake_report_job(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate the report for the datasets in ``scan_manifest``, using per-dataset row limits."""
    datasets = tuple(scheduled_datasets(spark, lake_dir).values())
    return _submit(
        spark, Manifest(datasets, output_dir or output_folder(spark, "report"))
    ).report


def lake_report_full(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a report on every row, type, array element and map key of the four datasets."""
    manifest = full_report_manifest(
        lake_dir, output_dir or output_folder(spark, "full-report")
    )
    return _submit(spark, manifest).report


def shared_lake_inventory(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the columns of the shared flat tables with sample values from a full scan."""
    manifest = Manifest(
        full_scan_datasets(lake_dir, SHARED_TABLES),
        output_dir or output_folder(spark, "shared-report"),
        keywords=SHARED_KEYWORDS,
    )
    return (
        _submit(spark, manifest)
        .report.select(
            "SATELLITE_TABLE", "ATTRIBUTE", "DATA_TYPE", "SAMPLE_DATA", "PERSONAL_DATA"
        )
        .toDF("table_name", "attribute", "data_type", "sample_data", "personal_data")
    )


def report_csv_export(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored catalog's report as a single CSV file and read it back."""
    path = output_dir or output_folder(spark, "catalog-report")
    report = catalog_report(
        read_catalog(spark, lake_dir), read_register(spark, lake_dir)
    )
    write_joined_csv(report, path, EXPORT_DELIMITER)
    return read_csv(spark, path, REPORT_COLUMNS, EXPORT_DELIMITER)


def masked_report_by_system(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write current fields to one CSV folder per source system, masking personal data samples."""
    fields = masked_fields(
        read_catalog(spark, lake_dir), read_register(spark, lake_dir)
    )
    fields = materialize(fields, "masked-fields")
    write_csv_folders(
        fields, output_dir or output_folder(spark, "masked-report"), "source_system"
    )
    return fields


def _submit(spark: SparkSession, manifest: Manifest) -> LakeReport:
    """Save the manifest as YAML, then load and run it the same way the CLI does."""
    path = f"{scratch_folder(spark, 'manifest')}/manifest.yaml"
    save_manifest(spark, manifest, path)
    return run_manifest(spark, load_manifest(spark, path))
