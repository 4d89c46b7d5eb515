"""Similarity self-join of documents on the Jaccard index of their word shingles.

Exact duplicates are collapsed first, then an LSH forest selects candidates from the remaining
texts. Only candidate texts are read again. They are compared exactly in tiles (block pairs) of
bounded size, which count links and emit only enough edges to connect the clusters. In a large
dense cluster, texts close to the consensus are provably linked and skip pairwise comparison.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tallyard.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    mix,
    offsets_to_row_indices,
    find_run_offsets,
    to_struct_array,
)
from tallyard.llm.forest import LSHForest
from tallyard.llm.linking import (
    compare_tiles,
    collapse_exact_duplicates,
    assign_blocks,
    assign_clusters,
)
from tallyard.llm.tables import TextLookup, row_key, text_or_empty
from tallyard.llm.words import Words, apply_text_kernel
from tallyard.operators.components import connected_components
from tallyard.operators.joins import Lookup, lookup_join
from tallyard.sources.scratch import materialize

SHINGLE_WORDS = 5
# Target block size in bytes. The per-text overhead bounds the number of texts in a block.
BLOCK_BYTES, TEXT_OVERHEAD = 2**21, 2**11
# Up to this many blocks, comparing all block pairs is cheaper than another scan of the texts.
SMALL_CLUSTER_BLOCKS = 8
# Number of shingle columns per matrix multiplication when counting intersections.
COLUMNS_PER_BATCH = 2048

_SKETCH_SCHEMA = "struct<fingerprint: array<bigint>, labels: array<bigint>>"


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as a flat array, with per-text offsets."""
    shingles, offsets = Words.of(texts).shingles(size, keep_short=True)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    run_starts = find_run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
    return shingles[run_starts], np.searchsorted(run_starts, offsets)


def _count_intersections(
    shingles: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the intersection size of each left/right pair of sets, not valid for self-pairs."""
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared, n_sets = counts > 1, len(offsets) - 1
    mask = is_shared[shingle_ids]
    rows = offsets_to_row_indices(offsets)[mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]
    intersections = np.zeros((len(range(n_sets)[left]), len(range(n_sets)[right])))
    for start in range(0, is_shared.sum(), COLUMNS_PER_BATCH):
        matrix = np.zeros(
            (n_sets, min(COLUMNS_PER_BATCH, is_shared.sum() - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + COLUMNS_PER_BATCH)
        matrix[rows[in_batch], columns[in_batch] - start] = 1
        intersections += matrix[left] @ matrix[right].T
    return intersections


def _compute_sketches(
    docs: DataFrame, forest: LSHForest, shingle_words: int
) -> DataFrame:
    """Compute a 128-bit fingerprint and the LSH labels of each row's shingle set."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, shingle_words)
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        row_offsets = lengths_to_offsets(has_words)
        sums = np.stack(
            [np.add.reduceat(half, starts) for half in (shingles, mix(shingles))], 1
        )
        return to_struct_array(
            fingerprint=to_list_array(2 * row_offsets, sums.view(np.int64).ravel()),
            labels=to_list_array(
                forest.trees * row_offsets, forest.labels(shingles, starts).ravel()
            ),
        )

    sketches = docs.select(
        struct(isnull("doc_id").alias("is_null"), "doc_id", row_key()).alias("rank"),
        octet_length(text_or_empty()).alias("n_bytes"),
        apply_text_kernel(sketch_batch, _SKETCH_SCHEMA, col("text")).alias("sketch"),
    )
    fingerprint = nullif("sketch.fingerprint", array()).alias("fingerprint")
    return materialize(sketches.select("rank", "n_bytes", fingerprint, "sketch.labels"))


def _row_weight() -> Column:
    return col("n_bytes") + TEXT_OVERHEAD


def _route_to_candidate_blocks(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``other`` block that may contain a match for it.

    A text outside dense clusters is routed to the blocks in the branches it probes, and a text
    inside one to the blocks that probe it. Matching texts are compared either way, but a dense
    cluster is not replicated for every outlier near it. In a dense branch (``is_crowded``), routes
    are computed per block, or per ``core`` if there is one, instead of per member. Members of the
    same core are not compared with each other.
    """
    group_id = coalesce("core", "block")

    def routing_key(name: str) -> Column:
        return when(col("is_crowded"), group_id).otherwise(col(name))

    def expand_cores(routes: DataFrame, endpoint: str) -> DataFrame:
        blocks = members.select(col("core").alias(endpoint), "block").filter(
            isnotnull(endpoint)
        )
        expanded = routes.join(blocks.distinct(), endpoint, "left")
        return expanded.withColumn(endpoint, coalesce("block", endpoint)).drop("block")

    entries = members.select("node", "block", "core", "in_crowd", inline("branches"))
    targets = entries.groupBy(
        "branch", routing_key("block").alias("other"), col("core").alias("other_core")
    ).agg(bool_or("is_probed").alias("is_probing"))
    sender = routing_key("node").alias("sender")
    senders = entries.filter("in_crowd OR is_probed").select(
        sender, "core", "branch", "in_crowd"
    )
    pairs = (
        senders.distinct().join(targets, "branch").filter("is_probing OR NOT in_crowd")
    )
    routes = (
        pairs.filter("(core = other_core) IS NOT TRUE")
        .select("sender", "other")
        .distinct()
    )
    routes = expand_cores(expand_cores(routes, "other"), "sender")
    sender_key = explode(array("node", "block")).alias("sender")
    keyed_members = members.select("row_key", "node", "copies", "block", sender_key)
    return keyed_members.join(routes, "sender").drop("sender").distinct()


def _merge_home_clusters(candidates: DataFrame) -> DataFrame:
    """Merge each ``home`` cluster into the largest one that probes a common dense branch.

    A dense cluster that spans several forest tasks is split into many home clusters. A branch only
    counts for a home cluster if at least a quarter of its members probe it, so a few texts bridging
    two dense clusters do not merge them.
    """
    probes = F.filter(
        "branches", lambda branch: branch["is_crowded"] & branch["is_probed"]
    )
    votes = candidates.filter("in_crowd").select(
        "home", explode(probes["branch"]).alias("branch")
    )
    vote_counts = votes.groupBy("home", "branch").agg(count("*").alias("votes"))
    with_sizes = vote_counts.join(candidates.groupBy("home").count(), "home")
    eligible = materialize(with_sizes.filter("4 * votes >= count"))
    largest = eligible.groupBy("branch").agg(
        F.max(struct("count", "home")).alias("largest")
    )
    merge_targets = lookup_join(eligible, largest, ["branch"])
    home_mapping = merge_targets.groupBy("home").agg(
        F.max("largest")["home"].alias("united")
    )
    remapped = lookup_join(candidates, home_mapping, ["home"], "left")
    return remapped.withColumn("home", coalesce("united", "home")).drop("united")


def _assign_hub_blocks(candidates: DataFrame) -> DataFrame | None:
    """Pick a ``hub`` block per large home cluster and return the members, or None if none exist."""
    members = assign_blocks(candidates, "home", _row_weight(), BLOCK_BYTES)
    blocks = members.select("home", "block").distinct()
    homes = blocks.groupBy("home").agg(
        F.min("block").alias("hub"), count("*").alias("blocks")
    )
    hubs = Lookup(homes.filter(col("blocks") > SMALL_CLUSTER_BLOCKS).drop("blocks"))
    if hubs.is_empty:
        return None
    return materialize(
        hubs.join_to(members, ["home"]).select(
            "row_key", "node", "copies", "block", "hub"
        )
    )


def _route_to_hub_blocks(dense_members: DataFrame) -> DataFrame:
    """Route members so that each block is compared only with its hub block."""
    to_hub = dense_members.withColumnRenamed("hub", "other")
    spokes = to_hub.filter("block <> other").selectExpr(
        "other AS block", "block AS other"
    )
    return to_hub.unionByName(
        lookup_join(to_hub.drop("other"), spokes.distinct(), ["block"])
    )


def _find_cliques(
    dense_members: DataFrame, get_shingle_sets: Callable, threshold: float
) -> DataFrame:
    """Find each dense cluster's ``core`` clique and count its links without pairwise comparison.

    The consensus ``C`` is the set of shingles present in a majority of the hub block's texts. Two
    sets that together miss ``r`` of them and add ``a`` others have a Jaccard index of at least
    ``(|C| - r) / (|C| + a)``. All sets that use less than half of the slack this bound allows are
    therefore linked with each other.
    """

    def compute_consensus(hub: pa.Table) -> pa.Table:
        shingles, counts = np.unique_counts(get_shingle_sets(hub)[0].view(np.int64))
        return pa.table(
            {"hub": hub["hub"][:1], "shingles": [shingles[2 * counts > len(hub)]]}
        )

    def filter_core(block: pa.Table, center: pa.Table) -> pa.Table:
        (shingles, offsets), consensus = (
            get_shingle_sets(block),
            center["shingles"][0].values.to_numpy(),
        )
        n_shared = np.add.reduceat(
            np.isin(shingles.view(np.int64), consensus), offsets[:-1], dtype=int
        )
        n_missing = len(consensus) - n_shared
        n_extra = np.diff(offsets) - n_shared
        is_close = (len(consensus) - 2 * n_missing) / (
            len(consensus) + 2 * n_extra
        ) > threshold
        return block.select(["node", "copies", "hub"]).filter(is_close)

    hubs = dense_members.filter("block = hub").groupBy("hub")
    centers = hubs.applyInArrow(compute_consensus, "hub bigint, shingles array<bigint>")
    centers = materialize(dense_members.select("block", "hub").distinct()).join(
        centers.hint("merge"), "hub"
    )
    blocks = dense_members.groupBy("block").cogroup(centers.groupBy("block"))
    core_members = materialize(
        blocks.applyInArrow(filter_core, "node bigint, copies bigint, hub bigint")
    )
    cores = core_members.groupBy("hub").agg(
        F.sum("copies").alias("total"), F.min("node").alias("leader")
    )
    return lookup_join(core_members, cores, ["hub"]).selectExpr(
        "node", "total - copies AS links", "leader", "xxhash64(hub) AS core"
    )


def _find_components(link_counts: DataFrame) -> DataFrame:
    return connected_components(link_counts.select("node", "leader").toDF("a", "b"))


def _assign_cores(candidates: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Assign a ``core`` id to each connected component that is larger than one block."""
    with_components = materialize(
        candidates.join(_find_components(link_counts), "node", "left")
    )
    weights = with_components.groupBy("component").agg(
        F.sum(_row_weight()).alias("weight")
    )
    cores = weights.filter(col("weight") > BLOCK_BYTES)
    cores = cores.select("component", xxhash64("component").alias("core"))
    return lookup_join(with_components, cores, ["component"], "left")


def _cluster_documents(
    docs: DataFrame, forest: LSHForest, shingle_words: int, *, count_links: bool
) -> DataFrame:
    """Cluster the rows. Without ``count_links``, ``n_links`` only shows whether a row has links."""
    sketches = _compute_sketches(docs, forest, shingle_words)

    def get_shingle_sets(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return build_shingle_sets(texts["text"].combine_chunks(), shingle_words)

    def are_linked(tile: pa.Table, left: slice, right: slice) -> np.ndarray:
        shingles, offsets = get_shingle_sets(tile)
        sizes = np.diff(offsets)
        n_shared = _count_intersections(shingles, offsets, left, right)
        return (
            n_shared / (sizes[left, None] + sizes[right] - n_shared) >= forest.threshold
        )

    def join_texts(assignments: DataFrame, key_source: DataFrame) -> DataFrame:
        texts = docs.select(row_key(), make_valid_utf8(text_or_empty()).alias("text"))
        keys = TextLookup(key_source.select("row_key"))
        matched = keys.join_to(
            texts, ["row_key"], hot_in=sketches.select("rank.row_key")
        )
        deduplicated = matched.groupBy("row_key").agg(first("text").alias("text"))
        return deduplicated.join(assignments, "row_key").drop("row_key")

    nodes = collapse_exact_duplicates(
        sketches, ["n_bytes", "labels"], monotonically_increasing_id()
    )
    node_metadata = nodes.select("node", "copies", "n_bytes", "rank.row_key")
    candidates = _merge_home_clusters(
        materialize(forest.search(nodes).join(node_metadata, "node"))
    )

    pass_results = []
    if (dense_members := _assign_hub_blocks(candidates)) is None:
        with_cores = candidates.withColumn("core", lit(None).cast("bigint"))
    elif count_links:
        cliques = _find_cliques(
            materialize(join_texts(dense_members, dense_members)),
            get_shingle_sets,
            forest.threshold,
        )
        pass_results.append(cliques.drop("core"))
        with_cores = materialize(
            candidates.join(cliques.select("node", "core"), "node", "left")
        )
    else:
        pass_results.append(
            compare_tiles(
                join_texts(_route_to_hub_blocks(dense_members), dense_members),
                are_linked,
            )
        )
        with_cores = _assign_cores(candidates, pass_results[0])
    regrouped = with_cores.withColumn("home", coalesce("core", "home"))
    members = assign_blocks(regrouped, "home", _row_weight(), BLOCK_BYTES)
    pass_results.append(
        compare_tiles(
            join_texts(_route_to_candidate_blocks(members), candidates), are_linked
        )
    )

    link_counts = reduce(DataFrame.union, pass_results)
    degrees = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = assign_clusters(
        sketches.select("rank", "fingerprint"),
        nodes,
        degrees,
        _find_components(link_counts),
    )
    return clusters.withColumn("kept", col("rank.row_key") == col("first.row_key"))


def jaccard_join(
    docs: DataFrame, forest: LSHForest = LSHForest(), shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Link documents whose shingle sets meet the forest's Jaccard similarity threshold.

    Returns one row per input row with its ``doc_id``, the smallest id in its connected component
    (``class_id``), the number of other rows it is linked with (``n_links``), and whether it is the
    cluster's representative (``kept``). No link is below the threshold, and the number of matches
    per document is not capped. A dense cluster of slight variations on one text takes linear work.
    More distant texts are compared with the whole cluster, at a cost proportional to their number
    times the cluster size, distributed across tasks.

    Case and punctuation are ignored, and texts are never truncated. A text shorter than a shingle
    counts as one shingle. Null texts and texts without words have no links. Duplicate rows are
    treated as exact matches and get the same result. Null ids sort last. Other columns are ignored,
    and empty input returns no rows. The input is scanned twice, so it must not change between
    scans.
    """
    clusters = _cluster_documents(docs, forest, shingle_words, count_links=True)
    return clusters.selectExpr(
        "rank.doc_id", "first.doc_id AS class_id", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row per :func:`jaccard_join` cluster, preserving all columns.

    Links are not counted, so a dense cluster of near-duplicates costs about two tile rows per text.
    The whole cluster is first compared with its hub block, and texts connected by that pass are not
    compared with each other again. The remaining texts are still compared with all their
    candidates. Edge cases are handled as in the join, and duplicate rows that contain words are
    reduced to one.
    """
    linked = _cluster_documents(docs, forest, shingle_words, count_links=False).filter(
        "n_links > 0"
    )
    key_counts = linked.groupBy("rank.row_key", "kept").count()
    keep_flags = TextLookup(
        key_counts.filter("NOT kept OR count > 1").drop("count"),
        repeated=count_if("kept"),
    )
    rows = docs.select(struct("*").alias("row"), row_key())
    flagged = keep_flags.join_to(rows, ["row_key"], "left")
    retained = flagged.filter("kept IS NULL")
    if keep_flags.measured["repeated"]:
        retained = retained.unionByName(
            flagged.filter("kept").dropDuplicates(["row_key"])
        )
    return retained.select("row.*")
