"""An append-only Parquet log with exactly-once writes keyed by batch number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus.sources import files


class BatchLog:
    """A Parquet log stored at ``path`` and partitioned by batch number."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def append(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append a batch idempotently. Readers see it only after it is fully written."""
        target_dir = f"{self._path}/batch_no={batch_no}"
        if files.exists(self._spark, target_dir):
            # A streaming query commits its state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        staging_dir = files.make_unique_folder(
            self._spark, self._path, "_draft", temporary=False
        )
        batch_df.hint("rebalance").write.mode("append").parquet(staging_dir)
        files.move(self._spark, staging_dir, target_dir)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._spark.read.parquet(self._path).drop("batch_no")
