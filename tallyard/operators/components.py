"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tallyard.functions.evaluation import coalesce_batches
from tallyard.operators.joins import Lookup, lookup_join
from tallyard.sources.scratch import materialize_with_count

# Maximum number of edges a task processes in memory at a time.
MAX_LOCAL_EDGES = 2_000_000


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def label_components(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with its component's smallest node. ``endpoints`` has one column per edge."""
    labels = np.arange(num_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        endpoints = labels[endpoints]
    return labels


def _find_local_leaders(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-hash node it is connected to within this batch of edges."""
    a, b, hash_a, hash_b = (column.to_numpy() for column in edges.columns)
    _, first_indices, endpoints = np.unique(
        np.append(hash_a, hash_b), return_index=True, return_inverse=True
    )
    nodes = np.append(a, b)[first_indices]
    labels = label_components(endpoints.reshape(2, -1), len(first_indices))
    return pa.record_batch({"node": nodes, "leader": nodes[labels]})


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-hash node in its local components, which cover its neighbors."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(iteration), node_col)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_find_local_leaders, coalesce_batches(batches, MAX_LOCAL_EDGES))

    hashed_edges = edges.withColumns({"lot_a": hash_node("a"), "lot_b": hash_node("b")})
    candidates = hashed_edges.mapInArrow(find_candidates, "node bigint, leader bigint")
    return candidates.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("component")
    )


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace each edge's endpoints with their leaders, allowing for skew from high-degree nodes."""
    a_mapped = leaders.join_to(edges.toDF("node", "b"), ["node"]).select(
        "component", "b"
    )
    both_mapped = leaders.join_to(
        a_mapped.toDF("a", "node"), ["node"], hot_in=edges.toDF("a", "node")
    )
    return both_mapped.select("a", col("component").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``bigint`` edges ``(a, b)`` with a representative ``component``.

    Each iteration merges nodes into their leaders and is expected to remove at least a quarter of
    them, so even a long chain converges in O(log n) iterations. Adjacency lists are never collected.
    """
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    leader_mappings = []
    while edge_count:
        leaders = Lookup(_elect_leaders(edges, len(leader_mappings)))
        leader_mappings.append(leaders.table)
        edges, edge_count = materialize_with_count(
            _normalize_edges(_contract_edges(edges, leaders))
        )

    labels = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(leader_mappings):
        joined = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels
