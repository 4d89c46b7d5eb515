"""Builds an approximate cosine k-NN graph with NN-descent (Dong, Charikar and Li, 2011).

The input ``points`` have a ``node``, a ``vector``, and a ``space``; only vectors in the same space
are compared. A link is an edge to a neighbor at or above the similarity threshold. Neighbor lists
are ordered by ``closeness``, which is the cosine similarity below the threshold and a hash of the
pair above it. A list that cannot hold all its links therefore holds a random sample of them, which
keeps a dense cluster better connected than the nearest neighbors would.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    every,
    expr,
    lit,
    row_number,
    when,
    xxhash64,
)

from tallyard.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    iter_weighted_slices,
    flatten_list_array,
    find_run_offsets,
)
from tallyard.llm.hyperplanes import partition_into_cells, gather_unit_vectors
from tallyard.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Target and maximum number of points per leaf when random hyperplanes partition a space.
LEAF, MAX_LEAF = 64, 256
# Approximate number of matrix elements that a task processes per multiplication.
CELLS_PER_BATCH = 2**19
# Closeness sentinels: every link scores at least _LINKED, and every neighbor scores above _FAR.
_LINKED, _FAR = 2.0, -2.0


@dataclass(frozen=True)
class Descent:
    """Configuration for an NN-descent search.

    A neighbor list starts with a capacity of ``neighbors`` and doubles, up to ``max_neighbors``,
    whenever links fill it. The lists are initialized from ``tables`` independent random-hyperplane
    partitionings. The search stops once it finds no new links and reaches the target ``recall``,
    or after ``max_steps``. Recall is audited on a sample of ``audit_rows`` points, whose true links
    are found by brute force against all points.
    """

    threshold: float = 0.98
    recall: float = 0.99
    neighbors: int = 8
    max_neighbors: int = 32
    tables: int = 8
    audit_rows: int = 2048
    max_steps: int = 12


@dataclass(frozen=True)
class NeighborGraph:
    """The ``links`` from ``node`` to ``neighbor``, with their recall on the audit sample.

    A node ``is_saturated`` if links fill its neighbor list at maximum capacity, so some may be
    missing. ``recall`` covers only unsaturated nodes, and is None if the audit found no links for
    them. If recall is below target, ``unfinished`` lists the spaces in which links were missed.
    """

    links: DataFrame
    n_saturated: int
    recall: float | None
    unfinished: list[int]


def _iter_spaces(
    points: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group points by space and yield each space with its row indices and unit vectors."""
    (values, offsets), spaces = (
        flatten_list_array(points["vector"]),
        points["space"].to_numpy(),
    )
    order, dims = np.argsort(spaces), np.diff(offsets)
    for rows in filter(len, np.split(order, find_run_offsets(spaces[order]))):
        yield spaces[rows[0]], rows, gather_unit_vectors(
            values, offsets[rows], dims[rows[0]]
        )


def _rebatch_by_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``pivot`` so that no pivot spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        last_pivot_start = find_run_offsets(table["pivot"].to_numpy())[-2]
        buffered = table[last_pivot_start:].to_batches()
        if last_pivot_start:
            yield table[:last_pivot_start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _propose_neighbors(
    descent: Descent,
    nodes: np.ndarray,
    units: np.ndarray,
    is_new: np.ndarray,
    min_closeness: np.ndarray,
) -> pa.RecordBatch:
    """Return the candidates within equal-sized groups that would improve a node's neighbor list."""
    closeness = units @ units.swapaxes(1, 2)
    group, src, dst = link_indices = np.nonzero(closeness >= descent.threshold)
    node_hashes = mix(nodes.view(np.uint64) + GOLDEN_RATIO_64)
    closeness[link_indices] = (
        _LINKED + mix(node_hashes[group, src] + node_hashes[group, dst]) / 2.0**64
    )
    skip_mask = ~(is_new[:, :, None] | is_new[:, None]) | np.eye(
        nodes.shape[1], dtype=bool
    )
    closeness[skip_mask] = _FAR

    order = np.argsort(-closeness)[:, :, : descent.max_neighbors]
    top_scores = np.take_along_axis(closeness, order, axis=2)
    within_capacity = (np.arange(order.shape[2]) < descent.neighbors) | (
        top_scores >= _LINKED
    )
    group, src, _ = selected = np.nonzero(
        within_capacity & (top_scores > min_closeness[:, :, None])
    )
    columns = [nodes[group, src], nodes[group, order[selected]], top_scores[selected]]
    return pa.record_batch(columns, ["node", "neighbor", "closeness"])


def _run_local_joins(
    descent: Descent, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a local join in each pivot group with a new member, batching groups of the same shape."""
    for table in _rebatch_by_pivot(batches):
        column_names = "pivot", "node", "is_new", "floor"
        pivots, nodes, is_new, min_closeness = (
            table[name].to_numpy() for name in column_names
        )
        values, offsets = flatten_list_array(table["vector"])
        member_rows = find_run_offsets(pivots, nodes)[:-1]
        group_offsets = find_run_offsets(pivots[member_rows])
        sizes = np.diff(group_offsets)
        dims = np.diff(offsets)[member_rows[group_offsets[:-1]]]
        is_active = (sizes > 1) & np.logical_or.reduceat(
            is_new[member_rows], group_offsets[:-1]
        )
        for size, dim in set(zip(sizes[is_active].tolist(), dims[is_active].tolist())):
            group_starts = group_offsets[:-1][
                is_active & (sizes == size) & (dims == dim)
            ]
            for chunk in iter_weighted_slices(
                np.full(len(group_starts), size * (size + dim)), CELLS_PER_BATCH
            ):
                rows = member_rows[group_starts[chunk, None] + np.arange(size)]
                units = gather_unit_vectors(values, offsets[rows], dim)
                yield _propose_neighbors(
                    descent, nodes[rows], units, is_new[rows], min_closeness[rows]
                )


def _build_leaf_pivots(points: DataFrame, tables: int, seed: int) -> DataFrame:
    """Partition each space by random hyperplanes once per table, and use each leaf as a pivot."""
    grouped_points = points.withColumnRenamed("space", "group")
    leaves = partition_into_cells(grouped_points, LEAF, MAX_LEAF, tables, seed)
    return leaves.selectExpr("cell AS pivot", "node", "true AS is_new")


def _build_neighborhoods(neighbor_lists: DataFrame, neighbors: int) -> DataFrame:
    """Group each point with its neighbors and its closest reverse neighbors."""
    by_closeness = Window.partitionBy("neighbor").orderBy(desc("closeness"), "node")
    ranked = neighbor_lists.withColumn("place", row_number().over(by_closeness))
    reverse_edges = ranked.filter(col("place") <= neighbors).select(
        "neighbor", "node", "is_new"
    )
    self_edges = neighbor_lists.filter("place = 1").select("node", "node", lit(False))
    members = (
        neighbor_lists.select("node", "neighbor", "is_new")
        .union(reverse_edges)
        .union(self_edges)
    )
    return members.toDF("pivot", "node", "is_new")


def _offers(descent: Descent, members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Self-join each pivot group and return the candidates that score above a node's ``floor``."""
    groups = members.join(vectors, "node").repartition("pivot")
    sorted_groups = groups.sortWithinPartitions("pivot", "node", desc("is_new"))
    schema = "node bigint, neighbor bigint, closeness double"
    candidates = sorted_groups.mapInArrow(partial(_run_local_joins, descent), schema)
    return candidates.selectExpr("*", "true AS is_new")


def _select_top_neighbors(descent: Descent, candidates: DataFrame) -> DataFrame:
    """Keep each node's closest candidates, doubling the list capacity while links would fill it."""
    deduplicated = candidates.groupBy("node", "neighbor").agg(
        F.max("closeness").alias("closeness"), every("is_new").alias("is_new")
    )
    by_node = Window.partitionBy("node")
    rank = row_number().over(by_node.orderBy(desc("closeness"), "neighbor"))
    top_neighbors = deduplicated.withColumn("place", rank).filter(
        col("place") <= descent.max_neighbors
    )
    with_counts = top_neighbors.withColumn(
        "n_links", count_if(col("closeness") >= _LINKED).over(by_node)
    )

    exponents = range(math.ceil(math.log2(descent.max_neighbors / descent.neighbors)))
    sizes = [descent.neighbors * 2**exponent for exponent in exponents]
    capacity_cases = [when(col("n_links") < size, size) for size in sizes]
    capacity = coalesce(*capacity_cases, lit(descent.max_neighbors))
    return with_counts.withColumn("capacity", capacity).filter("place <= capacity")


def _sample_ground_truth(
    descent: Descent, points: DataFrame
) -> list[tuple[int, int, int]]:
    """Brute-force a fixed-size sample and return (node, space, link count) for its linked nodes."""
    vectors = points.select("node", "space", "vector")
    sample = vectors.orderBy(xxhash64("vector")).limit(descent.audit_rows).toArrow()
    nodes = sample["node"].to_numpy()
    queries_by_space = {
        space: (rows, units) for space, rows, units in _iter_spaces(sample)
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts = np.zeros(len(nodes), np.int64)
        for batch in batches:
            for space, rows, units in _iter_spaces(batch):
                if space not in queries_by_space:
                    continue
                (query_rows, queries), batch_nodes = (
                    queries_by_space[space],
                    batch["node"].to_numpy()[rows],
                )
                for chunk in iter_weighted_slices(
                    np.full(len(rows), len(query_rows)), CELLS_PER_BATCH
                ):
                    is_match = units[chunk] @ queries.T >= descent.threshold
                    link_counts[query_rows] += (
                        is_match & (batch_nodes[chunk, None] != nodes[query_rows])
                    ).sum(axis=0)
        yield pa.record_batch({"node": nodes, "links": link_counts}).filter(
            link_counts > 0
        )

    counts = vectors.mapInArrow(count_links, "node bigint, links bigint").groupBy(
        "node"
    )
    space_by_node = dict(zip(nodes.tolist(), sample["space"].to_pylist()))
    return [
        (node, space_by_node[node], n_links)
        for node, n_links in counts.sum("links").collect()
    ]


def build_neighbor_graph(points: DataFrame, descent: Descent) -> NeighborGraph:
    """Build the neighbor graph of a materialized table of points and return its links.

    The first step compares all neighbors of neighbors. While audited recall is below target, later
    steps do the same and add new random leaves; after that they only follow links. If links are too
    rare to appear in the audit sample, new leaves are added until they yield no new links.
    """
    ground_truth = _sample_ground_truth(descent, points)
    is_link = col("closeness") >= _LINKED
    is_saturated = col("n_links") >= descent.max_neighbors
    is_audited = f"place = 1 AND node IN ({', '.join(str(row[0]) for row in ground_truth) or 'NULL'})"
    metric_exprs = {
        "audited": expr(f"collect_list(if({is_audited}, array(node, n_links), NULL))"),
        "new_links": count_if(is_link & col("is_new") & ~is_saturated),
        "saturated": count_if(is_saturated & (col("place") == 1)),
    }

    vectors = points.select("node", "vector")
    leaves = _build_leaf_pivots(points, descent.tables, 0)
    candidates = _offers(descent, leaves, vectors.withColumn("floor", lit(_FAR)))
    for step in range(descent.max_steps + 1):
        neighbor_lists, metrics = materialize_with_metrics(
            _select_top_neighbors(descent, candidates), **metric_exprs
        )
        found_by_node = dict(metrics["audited"])
        n_expected = 0
        missed_by_space = Counter()
        for node, space, links in ground_truth:
            if (n_found := found_by_node.get(node, 0)) < descent.max_neighbors:
                n_expected += links
                missed_by_space[space] += links - n_found
        recall = (
            (n_expected - missed_by_space.total()) / n_expected if n_expected else None
        )
        log.info("Step %d: %d new links, recall %s", step, metrics["new_links"], recall)

        is_below_target = (
            recall < descent.recall if n_expected else metrics["new_links"] > 0
        )
        must_explore = step == 0 or is_below_target
        if step == descent.max_steps or not (must_explore or metrics["new_links"]):
            break
        active_edges = neighbor_lists.filter(~is_saturated & (is_link | must_explore))
        members = _build_neighborhoods(active_edges, descent.neighbors)
        if is_below_target and (step > 0 or not n_expected):
            members = members.union(
                _build_leaf_pivots(points, descent.tables, step + 1)
            )
        min_closeness = neighbor_lists.filter("place = capacity").selectExpr(
            "node", "closeness AS floor"
        )
        vectors_with_floor = vectors.join(min_closeness, "node", "left").fillna(
            _FAR, "floor"
        )
        new_candidates = _offers(descent, members, vectors_with_floor)
        candidates = new_candidates.union(
            neighbor_lists.selectExpr("node", "neighbor", "closeness", "false")
        )

    links = neighbor_lists.filter(is_link).select(
        "node", "neighbor", is_saturated.alias("is_saturated")
    )
    return NeighborGraph(
        links,
        metrics["saturated"],
        recall,
        sorted(+missed_by_space) if is_below_target else [],
    )
