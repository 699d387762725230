"""Field inventories and personal-data discovery for data lakes, on Apache Spark."""

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.jobs.dataset_scan import inventory_dataset
from lakecensus.jobs.lake_report import LakeReport, run_manifest
from lakecensus.jobs.manifest import (
    ALL_ROWS,
    Dataset,
    Manifest,
    RowOrder,
    load_manifest,
)
from lakecensus.operators.inventory import Labels, Mode, inventory

__all__ = [
    "ALL_ROWS",
    "DEFAULT_KEYWORDS",
    "Dataset",
    "Keywords",
    "Labels",
    "LakeReport",
    "Manifest",
    "Mode",
    "RowOrder",
    "inventory",
    "inventory_dataset",
    "load_manifest",
    "run_manifest",
]
