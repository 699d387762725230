"""Test minimax sharding against a dynamic programming reference implementation."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, shiftright

from lakecensus.llm import sharding
from lakecensus.llm.queries import SHARDS, balanced_shards, shard_documents
from tests.llm.corpus import create_df, table_rows, with_conflicting_columns
from tests.support import assert_same_rows


def optimal_max_shard_size(sizes, shards):
    prefix_sums = [0, *accumulate(sizes)]
    best = prefix_sums
    for _ in range(shards - 1):
        best = [
            min(max(best[j], end - prefix_sums[j]) for j in range(i + 1))
            for i, end in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def sum_by_key(rows, key):
    totals = Counter()
    for row in rows:
        totals[row[key]] += row.size
    return totals


@pytest.mark.parametrize(("shards", "giant"), [(1, 1), (7, 1), (7, 10_000), (200, 1)])
def test_range_partitioning_minimizes_max_shard_size(spark, monkeypatch, shards, giant):
    monkeypatch.setattr(sharding, "_SPLIT_BITS", 3)
    rng = random.Random(shards)
    keys = [-(2**63), 2**63 - 1, *range(40), *(rng.getrandbits(62) for _ in range(60))]
    rows = [(n, rng.choice(keys), rng.randint(1, 60)) for n in range(400)] + [
        (400, 20, giant)
    ]
    docs_df = create_df(spark, rows, "doc_id long, key long, size long")
    sharded = sharding.assign_shards(
        docs_df, shards, key=col("key"), size=col("size")
    ).collect()

    assert_same_rows([row[:3] for row in sharded], rows)
    assert_contiguous_slots(sharded)
    group_sizes = sum_by_key(sharded, "key")
    shard_sizes = sum_by_key(sharded, "shard")
    shard_ids = [
        shard for _, shard in sorted({(row.key, row.shard) for row in sharded})
    ]
    assert shard_ids == sorted(shard_ids) and len(shard_ids) == len(group_sizes)
    assert max(shard_sizes) < shards
    sizes = [group_sizes[key] for key in sorted(group_sizes)]
    assert max(shard_sizes.values()) == optimal_max_shard_size(sizes, shards)
    assert len(shard_sizes) == min(shards, len(group_sizes))


def test_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é" * 1_000_000),
        (4, "x"),
        (4, "x"),
        (None, "x"),
        (None, "y"),
    ]
    sharded = shard_documents(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    assert_same_rows([row[:2] for row in sharded], rows)
    assert_contiguous_slots(sharded)
    assert len({(row.text or "", row.shard) for row in sharded}) == 4
    assert {row.key for row in sharded} == {"clash"}
    assert shard_documents(create_df(spark, [])).isEmpty()


def test_null_ids_do_not_cause_skew(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        sharding, "materialize", lambda df, _: captured_dfs.append(df) or df
    )
    assert_contiguous_slots(
        shard_documents(
            create_df(spark, [(None, str(n)) for n in range(500)])
        ).collect()
    )
    assert captured_dfs[0].select(shiftright("ticket", 60)).distinct().count() == 16


def test_balances_shards_on_documents_table(spark, medium_lake):
    texts = dict(table_rows(medium_lake, "documents", "doc_id", "text"))
    sharded = balanced_shards(spark, medium_lake).collect()
    encoded = ((doc_id, text.encode()) for doc_id, text in texts.items())
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert_same_rows([row[:4] for row in sharded], expected)
    assert_contiguous_slots(sharded)
    assert len({(texts[row.doc_id], row.shard) for row in sharded}) == len(
        set(texts.values())
    )
    shard_sizes = sum_by_key(sharded, "shard")
    max_group_size = max(sum_by_key(sharded, "text_crc32").values())
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / SHARDS) <= max_group_size
        for shard in range(SHARDS)
    )
