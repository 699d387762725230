"""A persistent catalog of all observed fields, loaded incrementally from batches of scan results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecensus.operators.catalog import FIELD_KEY
from lakecensus.operators.partitioning import join_lookup
from lakecensus.sources.stored_table import DEFAULT_BUCKETS, StoredTable


class CatalogStore:
    """A catalog table stored at ``path``, keyed by dataset, field path and type.

    Every stored statistic is a min or max aggregate, so loads are idempotent and independent of
    batch boundaries and arrival order, and a late-arriving scan never overwrites newer data. This
    also allows merge-on-read: a load only needs to append the statistics for its own fields.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self._table = StoredTable(spark, path, ["dataset_id"], buckets)

    def load(self, records: DataFrame) -> None:
        """Atomically upsert the batch's fields into the catalog."""
        sample_sql = "struct(scanned_at, record_id, sample_data)"
        field_stats = records.selectExpr(
            *FIELD_KEY,
            "scanned_at AS first_seen",
            "scanned_at AS last_seen",
            f"if(sample_data != '', {sample_sql}, NULL) AS best_sample",
        )
        self._table.append(_merge_field_stats(field_stats))

    def compact(self) -> None:
        """Compact the table to one row per field without changing results. Run when reads slow down."""
        self._table.compact(_merge_field_stats)

    def read(self) -> DataFrame:
        """Return each field's first and last seen times, latest non-empty sample and current flag."""
        field_stats = self._table.read()
        latest_scans = field_stats.groupBy("dataset_id").agg(
            F.max("last_seen").alias("last_scan")
        )
        return join_lookup(
            _merge_field_stats(field_stats), latest_scans, ["dataset_id"]
        ).selectExpr(
            *FIELD_KEY,
            "first_seen",
            "last_seen",
            "coalesce(best_sample.sample_data, '') AS sample_data",
            "last_seen = last_scan AS is_current",
        )


def _merge_field_stats(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*FIELD_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("best_sample").alias("best_sample"),
    )
