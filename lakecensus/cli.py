"""Command-line interface for running the report job defined by a manifest."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from typing import NoReturn

from pyspark.sql import SparkSession

from lakecensus.jobs.lake_report import run_manifest
from lakecensus.jobs.manifest import ManifestError, load_manifest

logger = logging.getLogger(__name__)

FAILURE = 1


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(FAILURE, f"{self.prog}: {message}\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and return the exit status: 1 for bad arguments or a bad manifest, else 0."""
    parser = _ArgumentParser(
        prog="lakecensus",
        description="List the fields of Avro and Parquet datasets and flag likely personal data.",
    )
    parser.add_argument(
        "-c",
        "--INVENTORY_CONFIG_FILE",
        dest="manifest",
        required=True,
        help="path of the YAML manifest, on any file system that Spark can read",
    )
    path = parser.parse_args(argv).manifest
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakecensus").setLevel(logging.INFO)

    spark = SparkSession.builder.getOrCreate()
    try:
        manifest = load_manifest(spark, path)
    except (FileNotFoundError, ManifestError) as error:
        logger.error("cannot run %s: %s", path, error)
        return FAILURE
    outcomes = run_manifest(spark, manifest).outcomes
    reported_count = sum(outcome.reason is None for outcome in outcomes)
    print(
        f"{reported_count} of {len(outcomes)} datasets reported in {manifest.output_path}"
    )
    return 0
