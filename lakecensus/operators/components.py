"""Connected components of a graph represented as an edge list with bigint node IDs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakecensus.operators.partitioning import join_lookup
from lakecensus.sources.shipping import ship_library
from lakecensus.sources.workspace import materialize

# Approximate number of edges a task buffers before computing local components.
_MAX_IN_MEMORY_LINKS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in columns ``a`` and ``b`` with its ``component``'s representative node.

    The graph is contracted until no edges remain. Each node merges into the lowest-hash node
    reachable from it through any one task's local edges. Rehashing on each iteration shrinks even
    a long chain by a constant factor, so the number of iterations is logarithmic.
    """
    ship_library(edges.sparkSession)
    edges = materialize(edges.select("a", "b").filter("a != b"), "links")
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            materialize(_choose_representatives(edges, seed=len(mappings)), "leaders")
        )
        edges = materialize(_contract_graph(edges, mappings[-1]), "links")

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for representatives in reversed(mappings):
        parent_labels = labels.withColumnRenamed("node", "leader")
        joined = join_lookup(representatives, parent_labels, ["leader"], "left")
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
        labels = materialize(labels, "components")
    return labels


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node reachable from each zero-based node via undirected ``(a, b)`` edges."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _MAX_IN_MEMORY_LINKS:
                yield _local_representatives(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _local_representatives(pa.Table.from_batches(buffer))

    hashed = edges.selectExpr(
        "*", *(f"xxhash64({seed}, {col}) AS hash_{col}" for col in "ab")
    )
    candidates = hashed.mapInArrow(find_candidates, "node bigint, choice bigint")
    representative_sql = f"min_by(choice, xxhash64({seed}, choice)) AS leader"
    return candidates.groupBy("node").agg(expr(representative_sql))


def _local_representatives(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"], edges["b"]])
    # Hashing a bigint is collision-free, so the hash serves as both node ID and sort key.
    hashes = np.concatenate([edges["hash_a"], edges["hash_b"]])
    _, first_indices, ranks = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = endpoints[first_indices]
    roots = min_reachable_nodes(*ranks.reshape(2, -1), len(nodes))
    return pa.record_batch({"node": nodes, "choice": nodes[roots]})


def _contract_graph(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, then drop self-loops and duplicate edges."""
    for col in ("a", "b"):
        lookup = representatives.selectExpr(f"node AS {col}", f"leader AS leader_{col}")
        edges = join_lookup(edges, lookup, [col])
    endpoint_exprs = (
        "least(leader_a, leader_b) AS a",
        "greatest(leader_a, leader_b) AS b",
    )
    return edges.selectExpr(*endpoint_exprs).filter("a != b").distinct()
