"""Build manifest entries for the lake's tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from urllib.parse import quote

from pyspark.sql import SparkSession

from lakecensus.jobs.manifest import ALL_ROWS, Dataset, Manifest
from lakecensus.operators.inventory import Labels, Mode
from lakecensus.plans.tables import DATASETS, read_table, table_path
from lakecensus.sources.datasets import FILE_TYPES, write_dataset
from lakecensus.sources.workspace import scratch_folder

# Datasets that ``modelled_path`` in the ``scan_manifest`` table can refer to.
SCHEDULED_DATASETS = ("booking_messages", "loyalty_members", "flight_holds")


def scheduled_datasets(spark: SparkSession, lake_dir: str) -> dict[int, Dataset]:
    """Return the ``scan_manifest`` entries with a supported file format, keyed by ``entry_id``.

    Lake tables are stored as Parquet, so Avro entries point to an exported copy.
    """

    @cache
    def resolve_path(file_type: str, name: str | None) -> str | None:
        if name not in SCHEDULED_DATASETS:
            return name and f"{lake_dir}/unscheduled/path={quote(name, safe='')}"
        if file_type == "avro":
            return export_as_avro(spark, lake_dir, name)
        return table_path(lake_dir, name)

    rows = read_table(spark, lake_dir, "scan_manifest").toLocalIterator()
    return {
        row.entry_id: Dataset(
            row.file_type,
            Labels(
                row.satellite_table,
                row.message_type,
                row.modelled_path,
                row.source_system,
            ),
            row.records_to_scan,
            resolve_path(row.file_type, row.modelled_path),
        )
        for row in sorted(rows, key=lambda row: row.entry_id)
        if row.file_type in FILE_TYPES
    }


def full_scan_datasets(
    lake_dir: str, table_names: Iterable[str]
) -> tuple[Dataset, ...]:
    """Build manifest entries for the given lake tables, with no row limit."""
    return tuple(
        Dataset(
            "parquet",
            Labels(name, "raw", name, "lake"),
            ALL_ROWS,
            table_path(lake_dir, name),
        )
        for name in table_names
    )


def full_report_manifest(
    lake_dir: str, output_dir: str, progress_dir: str | None = None
) -> Manifest:
    """Build the manifest for the full report. Pass ``progress_dir`` to make runs resumable."""
    datasets = full_scan_datasets(lake_dir, DATASETS)
    return Manifest(datasets, output_dir, mode=Mode.FULL, progress_path=progress_dir)


def export_as_avro(spark: SparkSession, lake_dir: str, table: str) -> str:
    """Export a whole table as Avro to a scratch directory for this run, and return its path."""
    path = f"{scratch_folder(spark, 'export')}/{table}.avro"
    write_dataset(read_table(spark, lake_dir, table), "avro", path)
    return path
