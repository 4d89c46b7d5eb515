"""Partitions groups of vectors into small cells of similar vectors using random hyperplanes.

Text embeddings tend to share a common direction, so hyperplanes through the origin would leave most
of them on one side. Each hyperplane instead passes through the centroid of the cell it splits, and
any cell that is still too large is split again through its own centroid.
"""

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    lit,
    log2,
    posexplode,
    xxhash64,
)

from tallyard.llm.arrays import to_list_array, flatten_list_array
from tallyard.operators.joins import Lookup, lookup_join
from tallyard.sources.scratch import materialize

# Maximum number of hyperplanes used to split a cell in one pass.
NUM_HYPERPLANES = 8
# Projections are quantized to integers up to this magnitude, so their mean is order-independent.
_PROJECTION_SCALE = 2**14


def gather_unit_vectors(values: np.ndarray, starts: np.ndarray, dim: int) -> np.ndarray:
    """Gather vectors of dimension ``dim`` from a flat array and L2-normalize them as float64."""
    vectors = values[starts[..., None] + np.arange(dim)].astype(np.float64)
    vectors /= np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _project_points(points: DataFrame, tables: int, seed: tuple[int, int]) -> DataFrame:
    """Return one row per point and ``table``, with its random projections in ``heights``."""

    @arrow_udf("array<array<smallint>>")
    def project(vectors: pa.Array) -> pa.Array:
        values, offsets = flatten_list_array(vectors)
        dims = np.diff(offsets)
        projections = np.empty((len(vectors), tables * NUM_HYPERPLANES), np.int16)
        for dim in np.unique(dims):
            directions = np.random.default_rng(seed).normal(
                size=(dim, tables * NUM_HYPERPLANES)
            )
            directions *= _PROJECTION_SCALE / np.linalg.norm(directions, axis=0)
            mask = dims == dim
            projections[mask] = (
                gather_unit_vectors(values, offsets[:-1][mask], dim) @ directions
            )
        by_table = to_list_array(
            np.arange(0, projections.size + 1, NUM_HYPERPLANES), projections.ravel()
        )
        return to_list_array(np.arange(0, len(by_table) + 1, tables), by_table)

    return points.select(
        "node", "group", posexplode(project("vector")).alias("table", "heights")
    )


def _split_cells(members: DataFrame, size: int) -> DataFrame:
    """Split each cell into cells of about ``size`` points, breaking ties on a plane by hash."""
    centroid = array(
        *[F.round(avg(col("heights")[plane])) for plane in range(NUM_HYPERPLANES)]
    )
    n_planes = ceil(log2(ceil(count("*") / size))).cast("int")
    splits = members.groupBy("cell").agg(
        centroid.alias("center"), n_planes.alias("planes")
    )
    side_exprs = [
        f"""{plane} < planes AND
        heights[{plane}] + getbit(xxhash64(node, cell), {plane}) > center[{plane}]"""
        for plane in range(NUM_HYPERPLANES)
    ]
    cell_expr = f"xxhash64(cell, {', '.join(side_exprs)}) AS cell"
    return lookup_join(members, splits, ["cell"]).selectExpr(
        "node", "`table`", cell_expr
    )


def partition_into_cells(
    points: DataFrame, size: int, limit: int, tables: int = 1, seed: int = 0
) -> DataFrame:
    """Assign each ``node`` a ``cell`` in each of ``tables`` independent hash tables.

    ``points`` must be materialized, and every ``vector`` in a ``group`` must have the same
    dimension. A cell lies within one group and holds up to about ``size`` points, and never more
    than ``limit``.
    """
    root_cell = xxhash64(lit(seed), "group", "table")
    members = _project_points(points, tables, (seed, 0)).withColumn("cell", root_cell)
    finished = []
    for depth in itertools.count(1):
        assignments = materialize(_split_cells(members, min(size, limit)))
        oversized_cells = Lookup(
            assignments.groupBy("cell").count().filter(col("count") > limit)
        )
        if oversized_cells.is_empty:
            return reduce(DataFrame.union, finished, assignments.select("node", "cell"))
        with_counts = oversized_cells.join_to(assignments, ["cell"], "left")
        finished.append(with_counts.filter("count IS NULL").select("node", "cell"))
        pending = with_counts.filter("count IS NOT NULL").select(
            "node", "table", "cell"
        )
        reprojected = _project_points(
            points.join(pending, "node", "semi"), tables, (seed, depth)
        )
        members = materialize(reprojected.join(pending, ["node", "table"]))
