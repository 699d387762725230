"""Join, ranking and partitioning helpers that preserve parallelism under data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

from lakecensus.functions.sql_text import quote
from lakecensus.operators.frames import constant_frame
from lakecensus.operators.sizes import (
    estimated_bytes,
    fits_broadcast,
    inputs_fit_broadcast,
    shuffle_partitions,
)
from lakecensus.sources.workspace import materialize

# Approximate maximum number of rows that one task should rank.
ROWS_PER_TASK = 2_000_000
# Files are compressed, so a materialized lookup must also meet this row limit to be broadcast.
MAX_BROADCAST_ROWS = 1_000_000
# Keys are counted in this many hash buckets, which bounds the histogram used to detect skew.
_KEY_HASH_BUCKETS = 1 << 16
# Spark does not create file splits below 4 MB, though flattening 256 KB justifies a task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split, ahead of expensive per-row work.

    Inputs large enough to use the whole cluster are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_tasks = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    num_splits = math.ceil(size_bytes / _MIN_SPLIT_BYTES)
    return df.repartition(num_tasks) if num_tasks > 2 * num_splits else df


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys`` value, assuming that rows with the same key are duplicates.

    On nested rows this is a third faster than ``dropDuplicates``, which aggregates every column.
    Spark also drops duplicates before the shuffle, so heavily duplicated records cause no skew.
    """
    key_cols = [quote(key) for key in keys]
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A lookup under the session's
    broadcast threshold is broadcast to avoid shuffling ``rows``. Spark greatly overestimates the
    size of aggregates, so a lookup that appears too large is materialized and measured. If it is
    still too large, a salted join is used.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    if inputs_fit_broadcast(rows):
        return rows.join(lookup, keys, how)
    lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup) and lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), keys, how)
    return _salted_join(rows, lookup, keys, how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with skewed keys salted, using more salt values for more frequent keys.

    A counting pass detects the skewed keys, and only their lookup rows are replicated per salt.
    """
    # Hash keys as strings so that equal int and bigint values share a bucket.
    string_keys = (col(key).cast("string") for key in keys)
    key_bucket = pmod(F.hash(*string_keys), lit(_KEY_HASH_BUCKETS)).alias("_key_class")
    skewed = _find_skewed_buckets(rows.select(key_bucket))
    if not skewed:
        return rows.join(lookup, keys, how)

    salt_counts = broadcast(
        constant_frame(rows.sparkSession, skewed, _key_class="int", _lanes="int")
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        bucketed = df.select("*", key_bucket).join(salt_counts, "_key_class", "left")
        return bucketed.withColumn("_lane", expr(salt_sql)).drop("_key_class", "_lanes")

    # Salt by input partition ID: it also spreads exact duplicates and is stable across retries.
    salted_rows = add_salt(rows, "pmod(spark_partition_id(), coalesce(_lanes, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_lanes, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [*keys, "_lane"], how).drop("_lane")


def _find_skewed_buckets(buckets: DataFrame) -> list[tuple[int, int]]:
    """Return ``(bucket, salt count)`` for each hash bucket that needs more than one salt.

    Each salt targets half a task's rows, since two salts may hash to the same partition.
    """
    counts = buckets.groupBy("_key_class").count()
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy())
    num_salts = (
        ceil(2 * row_fraction * shuffle_partitions(buckets)).cast("int").alias("_lanes")
    )
    return [
        tuple(row)
        for row in counts.select("_key_class", num_salts).filter("_lanes > 1").collect()
    ]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    Ranking runs in stages: each group is salted, and the top ``limit`` rows per salt are ranked
    again with fewer salts until one remains. Unless the input is small, no task sorts a whole
    group.
    """

    def keep_top_n(rows: DataFrame, *salt_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        )
        return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)

    salts_per_task = max(2, ROWS_PER_TASK // max(limit, 1))
    num_salts = 1 if inputs_fit_broadcast(df) else shuffle_partitions(df)
    while num_salts > 1:
        df = keep_top_n(
            df.withColumn("_lane", spark_partition_id() % num_salts), "_lane"
        )
        num_salts = math.ceil(num_salts / salts_per_task)
    return keep_top_n(df.drop("_lane"))


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Number the rows of each group from 1 by ``order_by``, scaling to groups of any size.

    Rows are range-partitioned and numbered within each partition. Only a partition's first and
    last groups can span partitions, so two counts per partition give the offsets to broadcast.
    """
    if keys and inputs_fit_broadcast(df):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(rank_col, row_number.cast("bigint"))

    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries come from sampling, so materialize the rows to keep them stable.
    partitioned = materialize(partitioned, "ranges").withColumn(
        "_group", struct(lit(0), *keys)
    )

    group_sizes = partitioned.groupBy("_range", "_group").count()
    group = struct("_group", "count")
    boundaries = group_sizes.groupBy("_range").agg(
        array(F.min(group), F.max(group)).alias("edges")
    )
    boundaries = boundaries.select("_range", inline(array_distinct("edges")))
    running_total = F.sum("count").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = boundaries.select(
        "_range", "_group", (running_total - col("count")).alias("_carried")
    )

    local_rank = F.row_number().over(
        Window.partitionBy("_range", "_group").orderBy(*order_by)
    )
    return (
        partitioned.join(broadcast(offsets), ["_range", "_group"], "left")
        .withColumn(rank_col, local_rank + coalesce("_carried", lit(0)))
        .drop("_range", "_group", "_carried")
    )
