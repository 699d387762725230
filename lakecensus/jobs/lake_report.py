"""Main job: build one CSV report from a manifest of datasets.

Each dataset's inventory is written to a separate table before the report is assembled. A dataset
that fails at any point in its scan therefore loses only its own rows, and with a
``progress_path`` an interrupted run resumes without rescanning completed datasets.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lakecensus.jobs.dataset_scan import InvalidBudgetError, scan_dataset
from lakecensus.jobs.manifest import Manifest
from lakecensus.operators.frames import constant_frame
from lakecensus.operators.inventory import (
    INVENTORY_COLUMNS,
    REPORT_COLUMNS,
    Mode,
    mask_samples,
)
from lakecensus.sources import files
from lakecensus.sources.csv_report import write_csv
from lakecensus.sources.datasets import get_read_error_cause
from lakecensus.sources.workspace import scratch_folder, scratch_scope

logger = logging.getLogger(__name__)

_STORED_SCHEMA = ", ".join(
    ["entry_no INT", "field_no INT", *(f"{name} STRING" for name in INVENTORY_COLUMNS)]
)


@dataclass(frozen=True)
class EntryResult:
    """Result of processing the manifest entry at zero-based index ``entry_no``.

    A reported entry has its inventory ``folder`` and the run that completed it. A skipped entry
    has an ``error_text`` and a ``reason``: ``missing``, ``unreadable`` or ``bad_budget``.
    """

    entry_no: int
    folder: str | None = None
    finished_in_run: int | None = None
    reason: str | None = None
    error_text: str | None = None


@dataclass(frozen=True)
class LakeReport:
    """Output of a completed run: per-entry results and ``inventories`` tagged with ``entry_no``."""

    outcomes: tuple[EntryResult, ...]
    inventories: DataFrame

    @property
    def report(self) -> DataFrame:
        """The rows and columns of the CSV report."""
        return self.inventories.select(*REPORT_COLUMNS)

    def summary(self) -> DataFrame:
        """Return one row per manifest entry with its status and report row counts."""
        entries_df = constant_frame(
            self.inventories.sparkSession,
            (
                (r.entry_no, r.finished_in_run, r.reason, r.error_text)
                for r in self.outcomes
            ),
            entry_no="int",
            finished_in_run="int",
            reason="string",
            error_text="string",
        )
        counts_df = self.inventories.groupBy("entry_no").agg(
            expr("count(*) AS report_rows"),
            expr("count_if(PERSONAL_DATA = 'Y') AS personal_rows"),
            expr("count_if(SAMPLE_DATA != '') AS sampled_rows"),
        )
        return (
            entries_df.withColumn(
                "status", expr("if(reason IS NULL, 'reported', 'skipped')")
            )
            .join(counts_df, "entry_no", "left")
            .fillna(0, ["report_rows", "personal_rows", "sampled_rows"])
        )


def run_manifest(spark: SparkSession, manifest: Manifest) -> LakeReport:
    """Inventory every dataset, skipping unreadable ones, and overwrite the CSV report.

    Other errors, such as a failed write or a lost cluster, raise and leave the last report intact.
    """
    return LakeRun(spark, manifest).finish()


class LakeRun:
    """A single run of a manifest that resumes from any checkpoints in ``progress_path``."""

    def __init__(self, spark: SparkSession, manifest: Manifest) -> None:
        self._spark, self._manifest = spark, manifest
        self._progress = manifest.progress_path or scratch_folder(spark, "lake-run")
        files.make_folder(spark, f"{self._progress}/finished")
        self._outcomes = self._saved_outcomes()
        self._run_no = 1 + max(
            (r.finished_in_run for r in self._outcomes.values()), default=0
        )

    def settle(self, entry_nos: Iterable[int]) -> tuple[EntryResult, ...]:
        """Scan the given entries if pending. Failures are not saved, so later runs retry them."""
        entry_nos = list(entry_nos)
        pending = defaultdict(list)
        for entry_no in dict.fromkeys(entry_nos):
            if entry_no not in self._outcomes:
                pending[self._manifest.datasets[entry_no]].append(entry_no)
        # Each scan gets its own copy of the caller's job group and other thread-local properties.
        scans = [
            inheritable_thread_target(self._spark)(
                partial(self._settle_equal, entry_group)
            )
            for entry_group in pending.values()
        ]
        with ThreadPoolExecutor(self._manifest.concurrent_scans) as pool:
            for results in pool.map(lambda scan: scan(), scans):
                self._outcomes.update((result.entry_no, result) for result in results)
        return tuple(self._outcomes[entry_no] for entry_no in entry_nos)

    def finish(self) -> LakeReport:
        """Scan all remaining entries, then publish the report."""
        results = self.settle(range(len(self._manifest.datasets)))
        report = LakeReport(results, self._stored(results))
        self._publish(report)
        return report

    def _settle_equal(self, entry_nos: list[int]) -> list[EntryResult]:
        """Scan a dataset once and reuse the result for duplicate entries."""
        result = self._scan(entry_nos[0])
        if result.folder is None:
            return [replace(result, entry_no=entry_no) for entry_no in entry_nos]
        return [
            result,
            *(
                self._save(entry_no, self._stored([result]))
                for entry_no in entry_nos[1:]
            ),
        ]

    def _stored(self, results: Iterable[EntryResult]) -> DataFrame:
        paths = (
            f"{self._progress}/{result.folder}" for result in results if result.folder
        )
        return self._spark.read.schema(_STORED_SCHEMA).parquet(*paths)

    def _scan(self, entry_no: int) -> EntryResult:
        manifest = self._manifest
        settings = manifest.keywords, manifest.mode, manifest.row_order
        try:
            with scratch_scope(self._spark) as scratch_dirs:
                df = scan_dataset(self._spark, manifest.datasets[entry_no], *settings)
                return self._save(
                    entry_no, mask_samples(df) if manifest.mask_samples else df
                )
        except FileNotFoundError as error:
            return self._skip(entry_no, "missing", str(error))
        except InvalidBudgetError as error:
            return self._skip(entry_no, "bad_budget", str(error))
        except Exception as error:
            # Only skip on read errors: skipping a valid dataset would silently omit report rows.
            if (cause := get_read_error_cause(error, scratch_dirs)) is None:
                raise
            return self._skip(entry_no, "unreadable", cause)

    def _save(self, entry_no: int, inventory_df: DataFrame) -> EntryResult:
        # Use a new directory per attempt so that an interrupted run's partial output is never read.
        folder = f"inventories/entry{entry_no}-{uuid.uuid4().hex}"
        tagged_df = inventory_df.withColumn("entry_no", lit(entry_no))
        tagged_df.write.parquet(f"{self._progress}/{folder}")
        checkpoint = {"folder": folder, "finished_in_run": self._run_no}
        marker_path = f"{self._progress}/finished/{self._marker_name(entry_no)}"
        files.create_text(self._spark, marker_path, json.dumps(checkpoint))
        logger.info("%s: inventory finished", self._manifest.datasets[entry_no].path)
        return EntryResult(entry_no, **checkpoint)

    def _skip(self, entry_no: int, reason: str, error: str) -> EntryResult:
        error_text = error.strip().partition("\n")[0] or reason
        path = self._manifest.datasets[entry_no].path
        logger.error("%s: skipped as %s: %s", path, reason, error_text)
        return EntryResult(entry_no, reason=reason, error_text=error_text)

    def _marker_name(self, entry_no: int) -> str:
        """Build the marker name from a hash of the scan settings, so changes trigger a rescan."""
        manifest = self._manifest
        settings_hash = _digest(
            manifest.datasets[entry_no].to_dict(),
            manifest.keywords.by_kind(),
            manifest.mode,
            manifest.row_order,
            manifest.mask_samples,
        )
        return f"entry{entry_no}-{settings_hash}.json"

    def _saved_outcomes(self) -> dict[int, EntryResult]:
        marker_dir = f"{self._progress}/finished"
        marker_names = set(files.list_names(self._spark, marker_dir))
        results = {}
        for entry_no in range(len(self._manifest.datasets)):
            if (name := self._marker_name(entry_no)) in marker_names:
                checkpoint = json.loads(
                    files.read_text(self._spark, f"{marker_dir}/{name}")
                )
                results[entry_no] = EntryResult(entry_no, **checkpoint)
        return results

    def _publish(self, report: LakeReport) -> None:
        """Write the CSV, unless the run is resumable and the same report is already published."""
        spark, manifest = self._spark, self._manifest
        report_hash = _digest(
            [result.folder for result in report.outcomes], manifest.delimiter
        )
        marker_path = f"{manifest.output_path}/_published-{report_hash}"
        if manifest.progress_path and files.exists(spark, marker_path):
            logger.info("the report at %s is up to date", manifest.output_path)
            return
        # A full report has one row per map key and grows with the data, so it uses part files.
        write_csv(
            report.inventories,
            manifest.output_path,
            manifest.delimiter,
            single_file=manifest.mode == Mode.FIRST_VALUE,
            sort_by=["entry_no", "field_no", "name"],
            columns=REPORT_COLUMNS,
        )
        if manifest.progress_path:
            files.create_text(spark, marker_path, "")
        logger.info("report written to %s", manifest.output_path)


def _digest(*parts: object) -> str:
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:16]
