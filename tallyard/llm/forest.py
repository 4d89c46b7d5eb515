"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) with its tries stored as one sorted table.

Each set has one 64-bit label per tree. The upper bits hash the tree's first MinHashes and each
trailing byte encodes one more, so a trie branch is a run of sorted labels with a common prefix.

Two sets with Jaccard similarity ``s`` share a prefix of ``d`` MinHashes with probability ``s**d``.
The shorter the prefix, the more trees a true match almost certainly collides in, and all but one of
those can be skipped. A set with oversized branches, caused for example by shared boilerplate,
therefore shortens its prefixes until it reaches the target recall without probing those branches.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyard.llm.arrays import GOLDEN_RATIO_64, mix, find_run_offsets

# Number of prefix lengths encoded in a label, and the maximum prefix length in MinHashes.
LEVELS, MAX_DEPTH = 4, 12
# A branch with more sets than this is oversized (``is_crowded``).
DENSE_CLUSTER_SIZE = 64
# When choosing a set's ``home``, ignore branches over this many times the size of the largest one
# it probes, since they contain sets from outside its own cluster.
HOME_PROBE_LIMIT = 16

_BRANCHES_SCHEMA = (
    "node bigint, depth bigint, size bigint, branch bigint, leader bigint"
)


@dataclass(frozen=True)
class LSHForest:
    """An index that finds a pair at or above ``threshold`` with probability at least ``recall``."""

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 36

    def __post_init__(self):
        if not self.depths:
            raise ValueError(
                f"{self.trees} trees are too few for this threshold and recall"
            )

    def sure_trees(self, depth: int) -> int:
        """Return how many trees a pair at the threshold almost surely collides in at ``depth``."""
        p_match, trees = self.threshold**depth, self.trees
        pmf = (
            math.comb(trees, n) * p_match**n * (1 - p_match) ** (trees - n)
            for n in range(trees)
        )
        return sum(cdf <= (1 - self.recall) / LEVELS for cdf in accumulate(pmf))

    @property
    def depths(self) -> list[int]:
        """Return the longest prefix lengths that can reach the target recall, longest first."""
        return [depth for depth in range(MAX_DEPTH, 0, -1) if self.sure_trees(depth)][
            :LEVELS
        ]

    def labels(self, shingles: np.ndarray, set_offsets: np.ndarray) -> np.ndarray:
        """Compute a row of labels, one per tree, for each non-empty set of shingle hashes."""
        max_depth = self.depths[0]
        min_depth = self.depths[-1]
        seeds = mix(
            np.arange(1, 1 + max_depth * self.trees, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        shingles_u32 = shingles.astype(np.uint32)
        minhashes = [
            np.minimum.reduceat(shingles_u32 * multiplier, set_offsets)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        level_hashes = mix(np.stack(minhashes, axis=1) + seeds).reshape(
            -1, max_depth, self.trees
        )
        labels = level_hashes[:, :min_depth].sum(axis=1)
        for depth in range(min_depth, max_depth):
            labels = labels << 8 | level_hashes[:, depth] & 0xFF
        return labels.view(np.int64)

    def _descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan sorted labels and yield, for each depth, the branches shared by multiple sets.

        A branch at either end of a batch may continue in an adjacent batch, so it counts as shared.
        Its size and leader (the minimum node id) then reflect only the current batch, which affects
        cost but not correctness.
        """
        for batch in filter(len, batches):
            labels = batch["label"].to_numpy().view(np.uint64)
            nodes = batch["node"].to_numpy()
            for level, depth in enumerate(self.depths):
                prefixes = labels >> 8 * level
                offsets = find_run_offsets(prefixes)
                run_lengths = np.diff(offsets)
                sizes = np.diff(offsets)
                sizes[[0, -1]] += 1
                columns = {
                    "node": nodes,
                    "depth": np.full(len(nodes), depth),
                    "size": np.repeat(sizes, run_lengths),
                    "branch": (mix(prefixes) + depth).view(np.int64),
                    "leader": np.repeat(
                        np.minimum.reduceat(nodes, offsets[:-1]), run_lengths
                    ),
                }
                yield pa.record_batch(columns).filter(columns["size"] > 1)

    def search(self, labeled_sets: DataFrame) -> DataFrame:
        """Select the branches to probe for matches, for each ``node`` with ``labels``.

        Each output row lists a node's shared ``branches``, flagged with ``is_crowded`` and
        ``is_probed``. A node is dropped if, at any depth, it shares fewer branches than a true
        match would imply. If oversized branches cannot be avoided at any depth, the node is flagged
        ``in_crowd`` and probes them at the longest prefix, regardless of size. ``home`` is the
        minimum nearby node id, which is the same for most members of a cluster.
        """
        entries = labeled_sets.select("node", explode("labels").alias("label"))
        tries = entries.repartitionByRange("label", "node").sortWithinPartitions(
            "label", "node"
        )
        branches_by_size = sort_array(
            collect_list(struct("size", "branch", "depth", "leader"))
        )
        branches = tries.mapInArrow(self._descend, _BRANCHES_SCHEMA)
        node_branches = branches.groupBy("node").agg(branches_by_size.alias("all"))
        last_probe = col("last_probe")

        def branches_at(depth: int) -> Column:
            return F.filter("all", lambda branch: branch["depth"] == depth)

        def annotate_branch(branch: Column) -> Column:
            return struct(
                branch["branch"].alias("branch"),
                (branch["size"] > DENSE_CLUSTER_SIZE).alias("is_crowded"),
                (
                    (branch["depth"] == last_probe["depth"]) & (branch <= last_probe)
                ).alias("is_probed"),
            )

        has_enough_branches = [
            size(branches_at(depth)) >= self.sure_trees(depth) for depth in self.depths
        ]
        # At each depth the smallest branches are probed, up to the largest that cannot be skipped.
        cutoffs = [
            element_at(branches_at(depth), -self.sure_trees(depth))
            for depth in self.depths
        ]
        small_cutoffs = [
            when(cutoff["size"] <= DENSE_CLUSTER_SIZE, cutoff) for cutoff in cutoffs
        ]
        candidates = node_branches.filter(reduce(operator.and_, has_enough_branches))
        home_branches = F.filter(
            "all",
            lambda branch: branch["size"] <= HOME_PROBE_LIMIT * last_probe["size"],
        )
        return candidates.withColumn(
            "last_probe", coalesce(*small_cutoffs, cutoffs[0])
        ).select(
            "node",
            transform("all", annotate_branch).alias("branches"),
            (last_probe["size"] > DENSE_CLUSTER_SIZE).alias("in_crowd"),
            array_min(home_branches["leader"]).alias("home"),
        )
