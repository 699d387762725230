"""Range-partition rows into shards by key, minimising the size of the largest shard."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    xxhash64,
)

from lakecensus.llm.frames import column, pack_columns, unpack_columns
from lakecensus.operators.sizes import shuffle_partitions
from lakecensus.sources.workspace import materialize

# Each pass splits a key range into about 2**_SPLIT_BITS subranges.
_SPLIT_BITS = 10
_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class ShardPlan:
    """The minimum feasible capacity and the highest key of each non-empty shard except the last."""

    capacity: int
    last_keys: tuple[int, ...]


class _KeyRange(NamedTuple):
    """An inclusive key range and its total size. Holds a single key group if ``low == high``."""

    low: int
    high: int
    size: int


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    *,
    key: Column,
    size: Column,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    ``key`` is a bigint sort key, and rows with the same key always share a shard. Using a text hash
    co-locates duplicates and randomises the corpus order. See ``plan_shards`` for the boundaries.
    Slots are ordered by a hash of id and key, so numbering stays parallel regardless of shard size,
    group size or the number of null ids.

    A null key or size is treated as 0. Duplicate rows and null ids get distinct slots. Existing
    ``shard`` and ``slot`` columns are replaced. With too few groups, trailing shards are empty.
    """
    key = coalesce(key.cast("bigint"), lit(0))
    row_hash = xxhash64(column(id_column), key)
    packed = pack_columns(rows, key=key, size=size.cast("bigint"), ticket=row_hash)
    sizes = materialize(packed.drop("row"), "shard-sizes")
    plan = plan_shards(sizes, n_shards)

    bucket_bits = math.ceil(
        _BUCKETS_PER_TASK * shuffle_partitions(rows) / n_shards
    ).bit_length()
    bucket_columns = {
        "shard": expr(_boundary_search_sql(plan.last_keys)),
        "lane": shiftright("ticket", 64 - bucket_bits),
    }
    # The bucket count is bounded by configuration, not data size, so the offsets can be broadcast.
    bucket_counts = sizes.withColumns(bucket_columns).groupBy(*bucket_columns).count()
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    offsets = bucket_counts.select(
        *bucket_columns, (running_total - col("count")).alias("offset")
    )

    row_number = F.row_number().over(
        Window.partitionBy(*bucket_columns).orderBy("ticket", "key")
    )
    sharded = packed.withColumns(bucket_columns).join(
        broadcast(offsets), list(bucket_columns)
    )
    return unpack_columns(
        sharded, shard=col("shard"), slot=col("offset") + row_number - 1
    )


def plan_shards(sizes: DataFrame, n_shards: int) -> ShardPlan:
    """Find the minimum capacity at which greedy packing fits all (``key``, ``size``) rows.

    A key group that exceeds the capacity gets its own shard. This still minimises the largest
    shard, and stops one skewed key from forcing all other groups into a few shards.

    The search uses only key range totals and treats them as divisible, which gives a lower bound.
    Spark then splits the ranges containing a shard boundary until all boundaries fall between
    groups, where the bound is tight. Each pass collects at most about a thousand totals per shard.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sizes = sizes.filter("size > 0")
    ranges = _split_key_ranges(sizes, [_KeyRange(-(2**63), 2**63 - 1, 0)])
    if not ranges:
        return ShardPlan(0, ())
    while True:
        end_offsets = list(accumulate(r.size for r in ranges))
        capacity = _find_min_capacity(ranges, end_offsets, n_shards)
        boundaries = [
            (offset, bisect_left(end_offsets, offset))
            for offset in _fill_shards_greedily(ranges, end_offsets, capacity, n_shards)
        ]
        to_split = {
            ranges[idx] for offset, idx in boundaries if offset != end_offsets[idx]
        }
        if not to_split:
            return ShardPlan(
                capacity, tuple(ranges[idx].high for _, idx in boundaries[:-1])
            )
        ranges = sorted(
            [*(set(ranges) - to_split), *_split_key_ranges(sizes, sorted(to_split))]
        )


def _find_min_capacity(
    ranges: Sequence[_KeyRange], end_offsets: Sequence[int], n_shards: int
) -> int:
    low, high = 1, end_offsets[-1]
    while low < high:
        middle = (low + high) // 2
        if (
            _fill_shards_greedily(ranges, end_offsets, middle, n_shards)[-1]
            == end_offsets[-1]
        ):
            high = middle
        else:
            low = middle + 1
    return low


def _fill_shards_greedily(
    ranges: Sequence[_KeyRange],
    end_offsets: Sequence[int],
    capacity: int,
    n_shards: int,
) -> list[int]:
    """Fill shards greedily and return the cumulative size at the end of each one."""
    boundaries, position = [], 0
    while position < end_offsets[-1] and len(boundaries) < n_shards:
        shard_end = min(position + capacity, end_offsets[-1])
        idx = bisect_left(end_offsets, shard_end)
        if shard_end < end_offsets[idx] and ranges[idx].low == ranges[idx].high:
            group_start = end_offsets[idx] - ranges[idx].size
            shard_end = group_start if group_start > position else end_offsets[idx]
        position = shard_end
        boundaries.append(position)
    return boundaries


def _split_key_ranges(sizes: DataFrame, ranges: Sequence[_KeyRange]) -> list[_KeyRange]:
    """Split sorted key ranges and return their non-empty subranges in key order."""
    lows = ", ".join(f"{r.low}L" for r in ranges)
    shifts = ", ".join(
        str(max(0, (r.high - r.low).bit_length() - _SPLIT_BITS)) for r in ranges
    )
    subranges = (
        sizes.withColumn("span", expr(_boundary_search_sql([r.high for r in ranges])))
        .filter(f"key >= get(array({lows}), span)")
        .groupBy("span", expr(f"shiftright(key, get(array({shifts}), span)) AS piece"))
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
        )
    )
    return sorted(
        _KeyRange(*row) for row in subranges.select(*_KeyRange._fields).collect()
    )


def _boundary_search_sql(boundaries: Sequence[int], offset: int = 0) -> str:
    """Build a SQL binary search that counts the sorted boundaries less than ``key``."""
    if not boundaries:
        return str(offset)
    middle = len(boundaries) // 2
    lower = _boundary_search_sql(boundaries[:middle], offset)
    upper = _boundary_search_sql(boundaries[middle + 1 :], offset + middle + 1)
    return f"if(key <= {boundaries[middle]}L, {lower}, {upper})"
