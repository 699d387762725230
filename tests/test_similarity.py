"""Compare set similarity, clustering and connected components with brute-force results."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from lakecensus.operators.components import connected_components
from lakecensus.operators.frames import constant_frame
from lakecensus.operators.set_index import SetIndex
from lakecensus.operators.similarity import cluster_families, find_similar_pairs
from tests.support import assert_same_rows


def create_membership_df(spark, sets):
    rows = ((set_id, str(token)) for set_id, tokens in sets.items() for token in tokens)
    return constant_frame(spark, rows, set_id="bigint", token="string")


def brute_force_similar_pairs(sets, threshold):
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        >= Fraction(str(threshold))
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def compute_expected_clusters(sets, threshold):
    components = find_connected_components(
        sets, brute_force_similar_pairs(sets, threshold)
    )
    return [
        (key, len(sets[key]), min(components[key]), len(components[key]))
        for key in sets
    ]


@pytest.fixture(scope="module")
def sets():
    """Build template variants over a small vocabulary, with duplicates, a chain and outliers."""
    rng = random.Random(5)
    templates = [set(rng.sample(range(60), size)) for size in (1, 4, 5, 9, 16, 17, 33)]
    variants = [
        rng.choice(templates) ^ set(rng.sample(range(60), rng.randrange(4)))
        for _ in range(160)
    ]
    chain = [set(range(100 + start, 110 + start)) for start in range(12)]
    outliers = [{999}, set(range(2000, 2100))]
    all_sets = [tokens for tokens in variants + chain + outliers if tokens]
    return dict(zip(rng.sample(range(-500, 500), len(all_sets)), all_sets))


# Small chunk and block sizes exercise the code paths for very large sets and skewed buckets.
SIZES = [(4096, 512), (4, 3)]


@pytest.mark.parametrize(("piece_tokens", "block_sets"), SIZES)
@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_find_similar_pairs(spark, sets, threshold, piece_tokens, block_sets):
    index = SetIndex(create_membership_df(spark, sets), threshold, piece_tokens)
    assert_same_rows(
        find_similar_pairs(index, block_sets),
        brute_force_similar_pairs(sets, threshold),
    )


@pytest.mark.parametrize(("piece_tokens", "block_sets"), SIZES)
def test_cluster_families(spark, sets, piece_tokens, block_sets):
    index = SetIndex(create_membership_df(spark, sets), 0.8, piece_tokens)
    assert_same_rows(
        cluster_families(index, block_sets), compute_expected_clusters(sets, 0.8)
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    size = 3000
    candidate_counts = []
    original_verify = SetIndex._verify

    def counting_verify(index, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(index, candidates_df)

    monkeypatch.setattr(SetIndex, "_verify", counting_verify)
    token_expr = "explode(concat(sequence(1L, 20L), array(100 + id))) AS token"
    membership_df = spark.range(size).selectExpr("id AS set_id", token_expr)
    result_df = cluster_families(SetIndex(membership_df, 0.8))
    assert_same_rows(result_df.select("family_id", "family_size"), [(0, size)] * size)
    assert sum(candidate_counts) < 20 * size


def test_empty_input_returns_no_pairs_or_clusters(spark):
    index = SetIndex(create_membership_df(spark, {}), 0.8)
    assert (
        find_similar_pairs(index).collect() == cluster_families(index).collect() == []
    )


@pytest.mark.parametrize("partitions", [1, 16])
def test_connected_components(spark, partitions):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000 + node, -1) for node in range(40)]
    edges = [*chain, *star, (500, 501), (501, 500), (500, 501)]
    edges_df = constant_frame(spark, edges, a="bigint", b="bigint")
    labels = dict(connected_components(edges_df.repartition(partitions)).collect())
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert set(labels) == set(components)
    assert all(labels[node] in components[node] for node in components)
    assert len(set(labels.values())) == 3
