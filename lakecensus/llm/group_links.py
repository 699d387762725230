"""Compute exact Jaccard links within candidate groups of sets, in blocks of bounded size.

A group's candidates are its members and the sets from other groups that probe it. Two candidates
are compared if at least one is a member. Pairs are never shuffled: each task emits only link counts
and enough links to preserve connectivity.

In a large group, similarity bounds resolve most pairs without comparing them. *Tight* candidates
are so close to the group's centroid that any two are linked. *Far* candidates have so many unique
tokens that no two are linked. A huge group of near duplicates or templated texts therefore takes
linear work. All other candidates are *loose*.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, count, expr, lit, size

from lakecensus.llm.frames import join_narrow
from lakecensus.llm.words import is_run_start
from lakecensus.operators.components import min_reachable_nodes
from lakecensus.operators.sizes import shuffle_partitions
from lakecensus.sources.workspace import materialize

# Target number of tokens per block. Each set counts as at least _MIN_WEIGHT tokens.
BLOCK_TOKENS = 1 << 17
_MIN_WEIGHT = 256
_CHUNK_COLUMNS = 2048


def link_within_groups(
    sets: DataFrame, candidate_groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``id``, ``links`` (a count to sum) and ``linked_to`` (a set in the same component).

    ``sets`` has ``id``, ``group``, ``size``, ``tokens``, ``shared`` (an upper bound on the overlap
    with any other set) and ``copies`` (the weight of a link to the set). ``candidate_groups`` maps
    the ``id`` of a set to each other ``group`` that it probes.
    """
    candidates = sets.selectExpr("id", "group", "true AS member").unionByName(
        candidate_groups.withColumn("member", lit(False))
    )
    candidates = candidates.join(sets.select("id", "size", "shared", "copies"), "id")
    weight = expr(f"least(greatest(size, {_MIN_WEIGHT}), {BLOCK_TOKENS // 2})")
    candidates = materialize(candidates.withColumn("weight", weight), "entrants")
    tokens = sets.select("id", "tokens")

    kinds = _classify_large_group_candidates(candidates, tokens, threshold)
    candidates = join_narrow(candidates, kinds, ["group", "id"], "left").fillna(
        {"kind": "loose"}
    )
    block_pairs = join_narrow(tokens, _deal_into_units(candidates), ["id"])

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _compare_sets(block_pair, threshold)

    # Set the partition count explicitly: a block pair is far more work than its byte size suggests.
    partition_keys = "group", "low_block", "high_block"
    comparisons = block_pairs.repartition(
        shuffle_partitions(block_pairs), *partition_keys
    ).groupBy(*partition_keys)
    comparisons = comparisons.applyInArrow(
        compare_block_pair, "id long, links long, linked_to long"
    )
    return comparisons.unionByName(_link_cliques(candidates.filter("kind = 'tight'")))


def _classify_large_group_candidates(
    entrants: DataFrame, tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign a ``kind`` (tight, far or loose) to each candidate of a multi-block group.

    Two sets that lack m1 and m2 tokens of a centroid of size c, and have e1 and e2 extra tokens,
    have a similarity of at least (c - m1 - m2) / (c + e1 + e2). A tight set uses at most half of
    the slack this bound allows. The bound holds for any centroid; a majority vote over a sample of
    about one block gives a good one.
    """
    block_count = expr(f"ceil(sum(weight) / {BLOCK_TOKENS}) AS blocks")
    large_groups = entrants.groupBy("group").agg(block_count).filter("blocks > 1")
    candidates = join_narrow(entrants, large_groups, ["group"]).selectExpr(
        "id", "group", "size", "shared", "pmod(xxhash64(id), blocks) = 0 AS votes"
    )
    candidates = join_narrow(tokens, candidates, ["id"])

    def compute_centroid(sample: pa.Table) -> pa.Table:
        unique_tokens, counts = np.unique(
            pc.list_flatten(sample["tokens"]).to_numpy(), return_counts=True
        )
        majority_tokens = pa.array(
            [unique_tokens[2 * counts > sample.num_rows]], pa.list_(pa.int64())
        )
        return pa.table({"group": sample["group"][:1], "centre": majority_tokens})

    samples = candidates.filter("votes").select("group", "tokens").groupBy("group")
    centroids = samples.applyInArrow(compute_centroid, "group long, centre array<long>")
    # Replicate each centroid to the salt values (lanes) in use, so no task gets a whole group.
    candidates = candidates.selectExpr(
        "*", f"pmod(xxhash64(id), {shuffle_partitions(tokens)}) AS lane"
    )
    centroids = centroids.join(candidates.select("group", "lane").distinct(), "group")
    p, q = threshold.numerator, threshold.denominator
    kind_sql = f"""
        CASE WHEN {q} * (c - overlap) + {p} * (size - overlap) <= {q - p} * c / 2 THEN 'tight'
             WHEN {p + q} * shared < {2 * p} * size THEN 'far'
             ELSE 'loose'
        END AS kind"""
    return (
        candidates.join(centroids, ["group", "lane"])
        .withColumn("c", size("centre").cast("bigint"))
        .withColumn("overlap", size(array_intersect("tokens", "centre")))
        .selectExpr("group", "id", kind_sql)
    )


def _link_cliques(tight_candidates: DataFrame) -> DataFrame:
    cliques = tight_candidates.groupBy("group").agg(
        expr("min(if(member, id, NULL)) AS linked_to"),
        expr("sum(if(member, copies, 0)) AS members"),
        expr("sum(copies) AS everyone"),
    )
    return join_narrow(
        tight_candidates, cliques.filter("members > 0"), ["group"]
    ).selectExpr("id", "if(member, everyone - copies, members) AS links", "linked_to")


def _deal_into_units(entrants: DataFrame) -> DataFrame:
    """Assign each candidate to a ``block`` and emit one row per block pair that includes it.

    Each block contains a single kind. Tight-tight and far-far block pairs are skipped.
    """
    block_counts = (
        expr(f"ceil(sum(if(kind = '{kind}', weight, 0)) / {BLOCK_TOKENS}) AS {kind}")
        for kind in ("loose", "tight", "far")
    )
    group_stats = entrants.groupBy("group").agg(
        count("*").alias("entrants"), *block_counts
    )
    return (
        join_narrow(entrants, group_stats.filter("entrants > 1"), ["group"])
        .selectExpr(
            "*",
            "CASE kind WHEN 'loose' THEN 0 WHEN 'tight' THEN loose ELSE loose + tight END AS first",
            "CASE kind WHEN 'loose' THEN loose WHEN 'tight' THEN tight ELSE far END AS own",
            "first + pmod(xxhash64(id), own) AS block",
            "if(kind = 'loose', 0, own) AS skipped",
            "loose + tight + far - skipped AS partners",
        )
        .filter("partners > 0")
        .withColumn("partner", expr("explode(sequence(0, partners - 1))"))
        .withColumn("other", expr("if(partner < first, partner, partner + skipped)"))
        .selectExpr(
            "id",
            "group",
            "member",
            "copies",
            "block",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )


def _compare_sets(block_pair: pa.Table, threshold: Fraction) -> pa.Table:
    ids, is_member, copies, block_ids = (
        block_pair[c].to_numpy() for c in ("id", "member", "copies", "block")
    )
    sizes = pc.list_value_length(block_pair["tokens"]).to_numpy().astype(np.int64)
    overlap = _compute_overlap_matrix(
        pc.list_flatten(block_pair["tokens"]).to_numpy(), sizes
    )

    adjacency = threshold.denominator * overlap >= threshold.numerator * (
        sizes[:, None] + sizes - overlap
    )
    adjacency &= is_member[:, None] | is_member
    if block_pair["low_block"][0] != block_pair["high_block"][0]:
        adjacency &= block_ids[:, None] != block_ids
    np.fill_diagonal(adjacency, False)

    roots = min_reachable_nodes(*np.nonzero(np.triu(adjacency)), len(ids))
    links = pa.table({"id": ids, "links": adjacency @ copies, "linked_to": ids[roots]})
    return links.filter(adjacency.any(axis=1))


def _compute_overlap_matrix(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise overlaps by multiplying the incidence matrix by its transpose in chunks."""
    order = np.argsort(tokens)
    is_first = is_run_start(tokens[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    boundaries = np.flatnonzero(is_run_start(columns // _CHUNK_COLUMNS))[1:]
    for chunk_rows, chunk_columns in zip(
        np.split(rows, boundaries), np.split(columns % _CHUNK_COLUMNS, boundaries)
    ):
        chunk = np.zeros((len(sizes), chunk_columns.max(initial=0) + 1), np.float32)
        chunk[chunk_rows, chunk_columns] = 1
        overlap += (chunk @ chunk.T).astype(np.int64)
    return overlap
