"""Shared steps of near-duplicate detection: exact deduplication, tiled comparison and clustering.

Input ``rows`` have a ``rank``, whose minimum selects a cluster's representative, and a
``fingerprint`` that is equal for exact duplicates. Rows with a null fingerprint are never linked.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tallyard.operators.components import label_components
from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize


def collapse_exact_duplicates(
    rows: DataFrame, shared_columns: Sequence[str], node_id: Column
) -> DataFrame:
    """Return one ``node`` per fingerprint, with its ``copies``, minimum rank and shared columns."""
    aggregations = count("*").alias("copies"), F.min("rank").alias("rank")
    grouped = rows.filter(col("fingerprint").isNotNull()).groupBy("fingerprint")
    deduplicated = grouped.agg(
        *aggregations, *[first(name).alias(name) for name in shared_columns]
    )
    # Materialize immediately so that a task retry cannot assign a node two different ids.
    return materialize(deduplicated.withColumn("node", node_id))


def assign_blocks(
    members: DataFrame, group_column: str, weight: Column, max_weight: int
) -> DataFrame:
    """Add a ``block`` id, splitting groups by hash into blocks of up to about ``max_weight``."""
    part_counts = members.groupBy(group_column).agg(
        ceil(F.sum(weight) / max_weight).alias("parts")
    )
    joined = lookup_join(
        members, part_counts.filter("parts > 1"), [group_column], "left"
    )
    salt = pmod(xxhash64(group_column, "node"), coalesce("parts", lit(1)))
    return joined.withColumn("block", xxhash64(group_column, salt)).drop("parts")


def compare_tiles(
    placed: DataFrame, are_linked: Callable[[pa.Table, slice, slice], np.ndarray]
) -> DataFrame:
    """Compare block pairs (tiles) exactly, without materializing node pairs as rows.

    ``placed`` has one row with ``node``, ``copies`` and ``block`` for each ``other`` block that the
    node must be compared with, including its own. ``are_linked`` takes a tile's rows and the slices
    of its two sides, and returns a Boolean adjacency matrix. The result has one row per tile and
    linked node, with the total copies of its neighbors (``links``) and the representative of its
    connected component within the tile (``leader``).
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        low, high = (tile[side][0].as_py() for side in ("low", "high"))
        split = np.searchsorted(blocks, high)
        adjacency = are_linked(
            tile, slice(None if low == high else split), slice(split, None)
        )
        edges = np.add(
            np.nonzero(np.triu(adjacency, 1) if low == high else adjacency),
            [[0], [split]],
        )
        degrees = np.bincount(
            edges.ravel(), copies[edges[::-1].ravel()], len(tile)
        ).astype(np.int64)
        roots = nodes[label_components(edges, len(tile))]
        return pa.table({"node": nodes, "links": degrees, "leader": roots}).filter(
            degrees > 0
        )

    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    tiles = placed.withColumns(tile_keys).drop("other").groupBy(*tile_keys)
    return materialize(
        tiles.applyInArrow(compare_tile, "node bigint, links bigint, leader bigint")
    )


def assign_clusters(
    rows: DataFrame, nodes: DataFrame, degrees: DataFrame, components: DataFrame
) -> DataFrame:
    """Add each row's ``n_links``, including duplicates, and its cluster's minimum rank (``first``).

    ``degrees`` holds the ``links`` of each linked node, and ``components`` holds its ``component``.
    """
    joined = nodes.join(degrees, "node", "left").join(components, "node", "left")
    linked = joined.select(
        "fingerprint",
        "rank",
        coalesce("component", "node").alias("component"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )
    linked = materialize(linked.filter("n_links > 0"))
    min_ranks = linked.groupBy("component").agg(F.min("rank").alias("first"))
    clusters = lookup_join(linked, min_ranks, ["component"]).select(
        "fingerprint", "first", "n_links"
    )
    return lookup_join(rows, clusters, ["fingerprint"], "left").withColumns(
        {"first": coalesce("first", "rank"), "n_links": zeroifnull("n_links")}
    )
