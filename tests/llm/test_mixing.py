"""Test token budget allocation, sampling rates and the rounding of rates to copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from lakecensus.llm.mixing import entropy_balance, allocate_token_budget
from lakecensus.llm.queries import source_mix
from tests.llm.corpus import (
    create_df,
    split_on_whitespace,
    table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def expected_mix_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if weights[source] * per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_meets_targets_on_documents_table_with_edge_case_sources(
    spark, medium_lake, tmp_path
):
    docs = table_rows(medium_lake, "documents", "doc_id", "text", "source")
    docs += [
        (-1, "a b\tc", None),
        (-2, None, None),
        (-3, "", "empty"),
        (-4, "w " * 300_000, "É"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, docs, "doc_id long, text string, source string")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    results = source_mix(spark, str(tmp_path)).collect()

    assert_same_rows(
        [row[:2] for row in results],
        [(i, len(split_on_whitespace(t))) for i, t, _ in docs],
    )
    by_source = defaultdict(list)
    for row in results:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in expected_mix_targets(sizes).items():
        rows = by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        max_rounding_error = max(row.size for row in rows) / 2
        assert abs(sum(row.taken for row in rows) - target) <= max_rounding_error + 0.01


def test_balances_two_columns_by_exponential_tilting(spark):
    rng = random.Random(2)
    rows = [
        (n, rng.choice("aab"), rng.choice(["x", None]), rng.randint(1, 19))
        for n in range(400)
    ]
    rows += [
        rows[0],
        (None, "a", "x", 5),
        (401, "a", "x", None),
        (402, "unwanted", "x", 7),
    ]
    schema = "doc_id long, source string, lang string, size long"
    docs_df = with_conflicting_columns(create_df(spark, rows, schema))
    marginals = {
        "source": [("a", 2000), ("b", 2500)],
        "lang": [("x", 1500), (None, 3000)],
    }
    targets = {
        name: create_df(spark, marginals[name], f"{name} string, target long")
        for name in marginals
    }
    mix = entropy_balance(docs_df, targets, tolerance=1e-3)

    results = mix.with_copies(docs_df).collect()
    for name, levels in marginals.items():
        for level, target in levels:
            weighted_size = sum(
                row.rate * (row.size or 0) for row in results if row[name] == level
            )
            assert weighted_size == pytest.approx(target, rel=1e-3)
    rates = {(row.source, row.lang): row.rate for row in results}
    assert rates["a", "x"] * rates["b", None] == pytest.approx(
        rates["b", "x"] * rates["a", None]
    )
    assert rates["unwanted", "x"] == 0

    copy_counts = Counter(row[:-2] for row in results for _ in range(row.copies))
    assert_same_rows(mix.repeat(docs_df.repartition(5)), copy_counts.elements())


def test_raises_when_target_exceeds_copy_limit(spark):
    docs_df = create_df(spark, [(1, "a", 10)], "doc_id long, source string, size long")
    targets = {"source": create_df(spark, [("a", 31)], "source string, target long")}
    with pytest.raises(ValueError, match="not met"):
        entropy_balance(docs_df, targets, max_iterations=3)


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    rows = [(1, 1), (12, 1), (77, 1), (5, 0), (5, None)]
    sources_df = create_df(spark, rows, "tokens long, weight long")
    assert_same_rows(
        allocate_token_budget(sources_df).select("target"),
        [(3,), (36,), (61,), (0,), (0,)],
    )
