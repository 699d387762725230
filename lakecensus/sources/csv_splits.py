"""Parallel reader for large CSV files with multiline values.

Quotes inside values are doubled, so a line break ends a record if and only if an even number of
quotes precedes it in the file. A first pass computes the quote parity of each input split. Each
task can then find the record boundaries in its own split, and only records that span splits need
to be reassembled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count_if,
    sort_array,
    struct,
)

from lakecensus.sources.shipping import ship_library

_SPLIT_KEY = ["file", "start"]
_FRAGMENT_SCHEMA = (
    "file string, start long, record string, opens boolean, closes boolean"
)


def read_quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` into a raw text ``record`` column, skipping headers."""
    ship_library(spark)
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
    )
    file_window = Window.partitionBy("file").orderBy("start")
    # Small enough to broadcast: one row per input split, roughly the job's task count.
    splits = lines.groupBy(*_SPLIT_KEY).agg(F.sum("flips").alias("flips"))
    starts_quoted = (F.sum("flips").over(file_window) - col("flips")) % 2 == 1
    splits = broadcast(splits.select(*_SPLIT_KEY, starts_quoted.alias("starts_quoted")))
    fragments = lines.join(splits, _SPLIT_KEY).mapInArrow(_join_lines, _FRAGMENT_SCHEMA)

    record_number = count_if("opens").over(
        Window.partitionBy("file").orderBy("start", "opens")
    )
    reassembled_df = (
        fragments.filter("NOT (opens AND closes)")
        .withColumn("number", record_number)
        .groupBy("file", "number")
        .agg(sort_array(collect_list(struct("start", "record"))).alias("pieces"))
        .select(array_join("pieces.record", "\n").alias("record"))
    )
    return fragments.filter("opens AND closes").select("record").union(reassembled_df)


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's record fragments, flagging whether each starts and ends its record."""
    split, buffer, opens, in_quotes = None, [], True, False

    def build_fragment(closes: bool) -> dict:
        return dict(
            zip(_SPLIT_KEY, split), record="\n".join(buffer), opens=opens, closes=closes
        )

    for batch in batches:
        fragments = []
        for file, start, line, quote_parity, starts_quoted in zip(
            *batch.to_pydict().values()
        ):
            if (file, start) != split:
                fragments += [build_fragment(closes=False)] if buffer else []
                split, buffer, opens, in_quotes = (
                    (file, start),
                    [],
                    not starts_quoted,
                    starts_quoted,
                )
                if start == 0:
                    continue
            buffer.append(line)
            in_quotes ^= quote_parity
            if not in_quotes:
                fragments.append(build_fragment(closes=True))
                buffer, opens = [], True
        if fragments:
            yield pa.RecordBatch.from_pylist(fragments)
    if buffer:
        yield pa.RecordBatch.from_pylist([build_fragment(closes=False)])
