"""Build the field inventory of a dataset partitioned by day."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import DateType, StructField, StructType

from lakecensus.functions.keywords import DEFAULT_KEYWORDS, Keywords
from lakecensus.functions.sql_text import quote
from lakecensus.operators.partitioning import deduplicate_by_key
from lakecensus.operators.profiles import count_values
from lakecensus.sources import files

DAY_COLUMN = "ingest_day"


@dataclass(frozen=True)
class DailyInventory:
    """A dataset with ``schema`` at ``data_path`` and its inventory at ``inventory_path``.

    Both are partitioned as ``ingest_day=<date>``. Records are deduplicated by ``id_column`` within
    each day before they are counted.
    """

    spark: SparkSession
    schema: StructType
    id_column: str
    data_path: str
    inventory_path: str
    keywords: Keywords = DEFAULT_KEYWORDS

    def land(self, records: DataFrame, received_at: str) -> None:
        """Append records to daily partitions based on the non-null column ``received_at``."""
        dated_df = records.withColumn(DAY_COLUMN, to_date(quote(received_at)))
        _daily_partition_writer(dated_df).mode("append").parquet(self.data_path)

    def days(self) -> list[datetime.date]:
        """Return the dates of the existing data partitions, in order."""
        names = files.list_names(self.spark, self.data_path)
        return [
            datetime.date.fromisoformat(name.removeprefix(f"{DAY_COLUMN}="))
            for name in names
        ]

    def build(self, day: datetime.date | None = None) -> None:
        """Build the inventory for all days, or read and overwrite only the partition for ``day``."""
        input_path = (
            self.data_path
            if day is None
            else f"{self.data_path}/{DAY_COLUMN}={day.isoformat()}"
        )
        reader = self.spark.read.schema(self._dated_schema).option(
            "basePath", self.data_path
        )
        writer = _daily_partition_writer(self._inventory(reader.parquet(input_path)))
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.inventory_path
        )

    def read(self) -> DataFrame:
        """Read the stored inventory: the value count, first id and flag for each day and path."""
        empty_df = self._inventory(self.spark.createDataFrame([], self._dated_schema))
        inventory_df = self.spark.read.schema(empty_df.schema).parquet(
            self.inventory_path
        )
        return inventory_df.select(*map(quote, empty_df.columns))

    @property
    def _dated_schema(self) -> StructType:
        return StructType([*self.schema.fields, StructField(DAY_COLUMN, DateType())])

    def _inventory(self, records: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_by_key(records, [self.id_column, DAY_COLUMN])
        return count_values(
            deduplicated_df, self.id_column, [DAY_COLUMN], self.keywords
        )


def _daily_partition_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits one file per small partition and splits large ones across tasks."""
    return df.hint("rebalance", DAY_COLUMN).write.partitionBy(DAY_COLUMN)
