"""Finds near-duplicate embeddings as connected components of a thresholded neighbor graph."""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    forall,
    isnotnull,
    lit,
    row_number,
    size,
    when,
    xxhash64,
)

from tallyard.llm.arrays import flatten_list_array
from tallyard.llm.descent import Descent, NeighborGraph, build_neighbor_graph
from tallyard.llm.hyperplanes import partition_into_cells, gather_unit_vectors
from tallyard.llm.linking import (
    compare_tiles,
    collapse_exact_duplicates,
    assign_blocks,
    assign_clusters,
)
from tallyard.operators.components import connected_components
from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize

log = logging.getLogger(__name__)

# Target number of vectors per block in the exact comparison.
BLOCK_VECTORS = 1024
# Angle added to a block's search radius, large enough to cover floating-point rounding error.
_COSINE_TOLERANCE = 1e-5


def _fingerprint_embeddings(embeddings: DataFrame) -> DataFrame:
    vector, label = col("embedding"), col("label")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    hashes = [xxhash64(lit(salt), label, vector) for salt in range(2)]
    return embeddings.select(
        col("vec_id").alias("rank"),
        when(is_valid, array(*hashes)).alias("fingerprint"),
        xxhash64(label, size(vector)).alias("space"),
        vector.alias("vector"),
    )


def _node_id() -> Column:
    """Derive each distinct vector's node id from its hash, since the ids seed random choices."""
    prefix = xxhash64("fingerprint").bitwiseAND(-256)
    return prefix + row_number().over(Window.partitionBy(prefix).orderBy("fingerprint"))


def _compute_graph_degrees(points: DataFrame, links: DataFrame) -> DataFrame:
    """Sum the ``copies`` of each node's neighbors, treating links as undirected."""
    undirected_links = (
        links.select("node", "neighbor")
        .union(links.select("neighbor", "node"))
        .distinct()
    )
    copy_counts = points.select(col("node").alias("neighbor"), "copies")
    return (
        undirected_links.join(copy_counts, "neighbor")
        .groupBy("node")
        .agg(F.sum("copies").alias("links"))
    )


def _extract_unit_vectors(points: pa.Table) -> np.ndarray:
    values, offsets = flatten_list_array(points["vector"])
    return gather_unit_vectors(values, offsets[:-1], offsets[1])


def _assign_dense_cluster_blocks(
    points: DataFrame, graph: NeighborGraph, components: DataFrame
) -> DataFrame:
    """Assign each point whose links may be incomplete to a ``block`` of similar points.

    Each component with a saturated node is treated as a dense cluster, as are the remaining points
    of each unfinished space.
    """
    saturated_nodes = graph.links.filter("is_saturated").select("node").distinct()
    dense_components = (
        components.join(saturated_nodes, "node").select("component").distinct()
    )
    tagged_points = points.join(
        lookup_join(components, dense_components, ["component"]), "node", "left"
    )
    dense_points = tagged_points.filter(
        isnotnull("component") | col("space").isin(graph.unfinished)
    )
    clusters = materialize(
        dense_points.select(
            "node", "vector", xxhash64("space", "component").alias("group")
        )
    )
    return materialize(
        partition_into_cells(clusters, BLOCK_VECTORS, 2 * BLOCK_VECTORS).toDF(
            "node", "block"
        )
    )


def _compute_block_bounds(
    points: DataFrame, block_members: DataFrame, threshold: float
) -> DataFrame:
    """Compute each block's centroid (``vector``) and minimum cosine for candidates (``least``).

    Angles obey the triangle inequality, so any vector linked to a block member is no further from
    the centroid than the block's angular radius plus the threshold angle.
    """

    def compute_bound(block: pa.Table) -> pa.Table:
        units = _extract_unit_vectors(block)
        vector_sum = units.sum(axis=0)
        norm = np.linalg.norm(vector_sum)
        centroid = vector_sum / norm if norm > _COSINE_TOLERANCE else units[0]
        max_angle = (
            np.arccos(np.clip([(units @ centroid).min(), threshold], -1, 1)).sum()
            + _COSINE_TOLERANCE
        )
        min_cosine = math.cos(max_angle) if max_angle < math.pi else -math.inf
        key_columns = {"node": block["block"][:1], "space": block["space"][:1]}
        return pa.table(key_columns | {"vector": [centroid], "least": [min_cosine]})

    blocks = (
        points.select("node", "space", "vector")
        .join(block_members, "node")
        .groupBy("block")
    )
    schema = "node bigint, space bigint, vector array<double>, least double"
    return materialize(blocks.applyInArrow(compute_bound, schema))


def _find_candidate_blocks(points: DataFrame, block_bounds: DataFrame) -> DataFrame:
    """Pair each ``node`` with every block (``host``) that may hold a match, comparing in tiles."""

    def group_by_tile(
        df: DataFrame, axis: str, other_df: DataFrame, other_axis: str
    ) -> GroupedData:
        other_blocks = other_df.select(
            "space", col("block").alias(other_axis)
        ).distinct()
        replicated = lookup_join(
            df.withColumnRenamed("block", axis), other_blocks, ["space"]
        )
        return replicated.groupBy("row", "column")

    def match_blocks(queries: pa.Table, bounds: pa.Table) -> pa.Table:
        query_idx, block_idx = np.nonzero(
            _extract_unit_vectors(queries) @ _extract_unit_vectors(bounds).T
            >= bounds["least"].to_numpy()
        )
        return pa.table(
            {
                "node": queries["node"].take(query_idx),
                "host": bounds["node"].take(block_idx),
            }
        )

    sides = points.select("node", "space", "vector"), block_bounds
    rows, columns = (
        assign_blocks(side, "space", lit(1), BLOCK_VECTORS) for side in sides
    )
    tiles = group_by_tile(rows, "row", columns, "column").cogroup(
        group_by_tile(columns, "column", rows, "row")
    )
    return tiles.applyInArrow(match_blocks, "node bigint, host bigint")


def _compare_dense_clusters(
    points: DataFrame, block_members: DataFrame, threshold: float
) -> DataFrame:
    """Find each link touching a dense cluster exactly once, in :func:`compare_tiles` format."""

    def are_linked(tile: pa.Table, left: slice, right: slice) -> np.ndarray:
        units = _extract_unit_vectors(tile)
        return units[left] @ units[right].T >= threshold

    candidates = _find_candidate_blocks(
        points, _compute_block_bounds(points, block_members, threshold)
    ).join(block_members, "node", "left")
    # Two linked members are each a candidate for the other's block; use only the lower block id.
    probes = materialize(
        candidates.filter("block IS NULL OR block > host").select("node", "host")
    )
    probe_blocks = assign_blocks(probes, "host", lit(1), BLOCK_VECTORS)
    block_pairs = probe_blocks.selectExpr("host AS block", "block AS other").distinct()
    tile_assignments = (
        block_members.withColumn("other", col("block"))
        .unionByName(lookup_join(block_members, block_pairs, ["block"]))
        .unionByName(probe_blocks.withColumnRenamed("host", "other"))
    )
    return compare_tiles(
        points.select("node", "copies", "vector").join(tile_assignments, "node"),
        are_linked,
    )


def link_embeddings(embeddings: DataFrame, config: Descent = Descent()) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Each output row has its ``vec_id``, the number of other rows it is linked to (``n_links``), the
    smallest id in its connected component (``component_id``), whether that is its own id
    (``kept``), and the search's ``audited_recall``, which is null if the audit found no links. No
    link is below the threshold. Vectors with more links than a neighbor list can hold are compared
    exactly, in tiles, against all vectors that could match them. The same applies to the vectors of
    a label that still fails the recall audit at the last step.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. Vectors of different dimensions are not compared. Duplicate rows count
    as copies of each other and get the same result. A null id is never the ``component_id`` of a
    component that has a non-null id. Other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = _fingerprint_embeddings(embeddings)
    points = collapse_exact_duplicates(fingerprinted, ["space", "vector"], _node_id())
    graph = build_neighbor_graph(points, config)
    links = graph.links.select("node", "neighbor")
    components = connected_components(links.toDF("a", "b"))
    if graph.unfinished:
        log.warning(
            "Recall %.4f; comparing %d labels exactly",
            graph.recall,
            len(graph.unfinished),
        )
    if graph.n_saturated or graph.unfinished:
        block_members = _assign_dense_cluster_blocks(points, graph, components)
        exact_matches = _compare_dense_clusters(points, block_members, config.threshold)
        for endpoint in ("node", "neighbor"):
            links = links.join(
                block_members.select(col("node").alias(endpoint)), endpoint, "anti"
            )
        partial_degrees = _compute_graph_degrees(points, links).union(
            exact_matches.select("node", "links")
        )
        degrees = partial_degrees.groupBy("node").agg(F.sum("links").alias("links"))
        edges = components.union(exact_matches.select("node", "leader"))
        components = connected_components(edges.toDF("a", "b"))
    else:
        degrees = _compute_graph_degrees(points, links)
    return assign_clusters(
        fingerprinted.select("rank", "fingerprint"), points, degrees, components
    ).select(
        col("rank").alias("vec_id"),
        "n_links",
        col("first").alias("component_id"),
        col("rank").eqNullSafe(col("first")).alias("kept"),
        lit(graph.recall).cast("double").alias("audited_recall"),
    )
