"""Distribute this package to executors for operators that run Python code in tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from lakecensus.sources import files
from lakecensus.sources.workspace import shared_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors once, unless ``--py-files`` already supplied the archive."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if _PACKAGE.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            sc.addPyFile(_store_archive(spark))


def _store_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    parent = f"{shared_folder(spark)}/lakecensus/scratch"
    path = (
        f"{files.make_unique_folder(spark, parent, 'code', temporary=True)}/{_ARCHIVE}"
    )
    files.create_bytes(spark, path, buffer.getvalue())
    return path
