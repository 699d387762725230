"""Streaming jobs over catalog scan records, which arrive incrementally and out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.types import is_assessed
from lakecensus.operators.catalog import FIELD_KEY, SCAN_KEY
from lakecensus.operators.partitioning import join_lookup
from lakecensus.sources.batch_log import BatchLog
from lakecensus.sources.stored_table import DEFAULT_BUCKETS, StoredTable
from lakecensus.sources.workspace import cached, materialize
from lakecensus.streaming.job import StreamJob, deduplicate_stream


class NewFieldAlerts(StreamJob):
    """Emit exactly one alert when a personal data field first appears in a dataset.

    The state tracks fields already alerted on. There is no watermark, because a field must not
    alert again however long it was absent, and late records must still be processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: DataFrame,
        keywords: Keywords = DEFAULT_KEYWORDS,
    ) -> None:
        super().__init__(spark, folder)
        self._systems = registry.select("dataset_id", "source_system")
        self._keywords = keywords
        self._log = BatchLog(spark, f"{folder}/alerts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        personal_fields = stream.filter(is_assessed() & self._keywords.is_personal())
        seen_at = F.min("scanned_at").alias("seen_at")
        return deduplicate_stream(
            personal_fields, ["dataset_id", "field_path"], seen_at
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            self._log.append(
                join_lookup(batch, self._systems, ["dataset_id"], "left"), batch_no
            )

    def read(self) -> DataFrame:
        return self._log.read()


class DatasetStatus(StreamJob):
    """Track each dataset's latest scan with its total and personal data field counts.

    The stream is stateless. The ``fields`` table holds each dataset's latest scan, with one row per
    field so that a very wide dataset cannot overload a task. Late-arriving older scans are ignored
    and superseded scans are dropped at the next compaction, so the table stays about the size of
    the current catalog. Storing a batch is idempotent, because each scan is recounted in full and
    status updates are monotonic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keywords: Keywords = DEFAULT_KEYWORDS,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        self._keywords = keywords
        self._table = StoredTable(spark, f"{folder}/status", ["dataset_id"], buckets)
        self.fields = StoredTable(spark, f"{folder}/fields", ["dataset_id"], buckets)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        with cached(batch.select(*FIELD_KEY, "scanned_at")) as records:
            scans = materialize(self._current_scans(records), "current-scans")
            self.fields.append(_filter_fields_by_scan(scans, records))
        counts = (
            _filter_fields_by_scan(scans, self.fields.read())
            .groupBy(*SCAN_KEY)
            .agg(
                count("*").alias("fields"),
                count_if(is_assessed() & self._keywords.is_personal()).alias(
                    "personal_fields"
                ),
            )
        )
        self._table.merge(materialize(counts, "scan-counts"), _latest_status, batch_no)
        if self.fields.needs_compaction():
            self.compact()

    def compact(self) -> None:
        """Drop superseded scans and duplicate rows from ``fields``."""
        self.fields.compact(
            partial(_filter_fields_by_scan, self._table.read().select(*SCAN_KEY))
        )

    def read(self) -> DataFrame:
        return self._table.read().withColumnRenamed("scanned_at", "last_scan")

    def _current_scans(self, records: DataFrame) -> DataFrame:
        """Return each dataset's latest scan in ``records``, unless a newer one is stored."""
        latest_scans = records.groupBy("dataset_id").agg(
            F.max("scanned_at").alias("scanned_at")
        )
        if not self._table.exists():
            return latest_scans
        joined_df = latest_scans.join(self.read(), "dataset_id", "left")
        return joined_df.filter("last_scan IS NULL OR last_scan <= scanned_at").select(
            *SCAN_KEY
        )


def _filter_fields_by_scan(scans: DataFrame, records: DataFrame) -> DataFrame:
    return join_lookup(records, scans, SCAN_KEY, "left_semi").distinct()


def _latest_status(counts: DataFrame) -> DataFrame:
    status = F.max(struct("scanned_at", "fields", "personal_fields")).alias("status")
    return counts.groupBy("dataset_id").agg(status).select("dataset_id", "status.*")
