"""Streaming jobs over a dataset's records as they are ingested into the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, to_date

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.sql_text import quote
from lakecensus.operators.flatten import personal_value_count
from lakecensus.operators.sampling import first_samples
from lakecensus.sources.batch_log import BatchLog
from lakecensus.sources.stored_table import StoredTable
from lakecensus.sources.workspace import cached
from lakecensus.streaming.job import StreamJob, deduplicate_stream


class LiveInventory(StreamJob):
    """Track the sample value with the lowest ``id_column`` per ``group_column`` and field path.

    A minimum is unaffected by duplicates and arrival order, so the stream needs no state beyond
    the stored inventory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        id_column: str,
        group_column: str,
        keywords: Keywords = DEFAULT_KEYWORDS,
    ) -> None:
        super().__init__(spark, folder)
        self._id = id_column
        self._group = group_column
        self._keywords = keywords
        self._table = StoredTable(
            spark, f"{folder}/inventory", [group_column, "field_path"]
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        with cached(first_samples(batch, self._id, [self._group])) as samples:
            self._table.merge(samples, self._first, batch_no)

    def read(self) -> DataFrame:
        return self._table.read().select(
            quote(self._group),
            "field_path",
            col("sample.value_text").alias("sample_data"),
            col("sample.id").alias("sample_id"),
            self._keywords.path_flag().alias("personal_data"),
        )

    def _first(self, samples: DataFrame) -> DataFrame:
        grouped = samples.groupBy("field_path", quote(self._group))
        return grouped.agg(F.min("sample").alias("sample"))


class DailyPersonalCounts(StreamJob):
    """Count messages and their personal data values per event day and ``group_column``.

    Each ID is counted once however late a duplicate arrives, so there is no watermark and the state
    keeps a small key per message. Rows with a null event time go to the ``quarantine`` log instead.
    """

    _COUNTS = ("messages", "personal_messages", "personal_values")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        id_column: str,
        time_column: str,
        group_column: str,
        keywords: Keywords = DEFAULT_KEYWORDS,
    ) -> None:
        super().__init__(spark, folder)
        self._id, self._time, self._group = map(
            quote, (id_column, time_column, group_column)
        )
        self._keywords = keywords
        self._table = StoredTable(spark, f"{folder}/counts", ["event_day"])
        self.quarantine = BatchLog(spark, f"{folder}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Count within each row first so that only a few values per message are shuffled.
        valid_df = stream.filter(isnotnull(self._time)).select(
            col(self._id).alias("id"),
            to_date(self._time).alias("event_day"),
            self._group,
            personal_value_count(stream.schema, self._keywords).alias("personal"),
        )
        quarantine_df = stream.filter(isnull(self._time)).select(
            struct("*").alias("undated")
        )
        deduplicated_df = deduplicate_stream(
            valid_df, ["id", "event_day", self._group, "personal"]
        )
        return deduplicated_df.unionByName(quarantine_df, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            counts = (
                batch.filter("event_day IS NOT NULL")
                .groupBy("event_day", self._group)
                .agg(
                    expr("count(*) AS messages"),
                    expr("count_if(personal > 0) AS personal_messages"),
                    expr("sum(personal) AS personal_values"),
                )
            )
            self._table.merge(counts, self._add_up, batch_no)
            self.quarantine.append(
                batch.filter("event_day IS NULL").select("undated.*"), batch_no
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def _add_up(self, counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self._COUNTS)
        return counts.groupBy("event_day", self._group).agg(*sums)
