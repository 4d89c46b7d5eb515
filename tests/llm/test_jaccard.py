"""Test the Jaccard join against an all-pairs comparison, and its LSH forest candidate search."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import forest, jaccard, tables
from tallyard.llm.forest import LSHForest
from tallyard.llm.jaccard import drop_near_duplicates, jaccard_join, build_shingle_sets
from tallyard.llm.reports import near_duplicate_classes
from tallyard.operators import joins
from tallyard.sources.scratch import materialize_with_count
from tests.llm.support import (
    documents,
    replace_words,
    label_connected_components,
    generate_text,
    get_shingles,
)
from tests.support import assert_matches_sql, assert_rows, make_df


def make_corpus() -> list[tuple]:
    base = generate_text(1, 150)
    chain = generate_text(2, 100)
    long_text = generate_text(3, 60_000)
    boilerplate = generate_text(4, 120)
    texts = [
        *[generate_text(seed, 40) for seed in range(100, 120)],
        *[replace_words(base, i, 7 * i % 150, word=f"w{i}") for i in range(90)],
        *[replace_words(chain, *range(10, end, 10)) for end in range(10, 100, 10)],
        *[f"{boilerplate} {generate_text(seed, 40)}" for seed in range(200, 230)],
        *[generate_text(5, 30)] * 40,
        *[
            long_text,
            replace_words(long_text, 59_990),
            replace_words(long_text, *range(30_000, 60_000, 10)),
        ],
        *["a b c d e f g h", "A, b. C d e f g h i", "a b c d e f g h i j k"],
        *["Übung “macht”", "übung macht!", "übung", None, None, "", "", "?!", "?!"],
    ]
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[0],
        rows[25],
        (None, generate_text(101, 40)),
        (None, generate_text(6, 9)),
    ]


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    components = label_connected_components([row[0] for row in rows], edges)
    return [
        (doc_id, class_id, n_links, doc_id == class_id)
        for doc_id, class_id, n_links in components
    ]


def get_cluster_labels(texts: list[str]) -> np.ndarray:
    shingles, offsets = build_shingle_sets(pa.array(texts), 5)
    return LSHForest().labels(shingles, offsets[:-1])


def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch, settings):
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 60_000)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rows = make_corpus()
    assert_rows(jaccard_join(documents(spark, rows)), brute_force_deduplicate(rows))


def test_keeps_one_row_per_cluster_without_broadcast_joins(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(tables, "TEXT_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "TINY_BYTES", -1)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = make_corpus()
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row
        for row, (*_, is_kept) in zip(rows, brute_force_deduplicate(rows))
        if is_kept
    }
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Use blocks of about 20 texts and record how many rows each pass sends to `compare_tiles`."""
    row_counts = []
    compare_tiles = jaccard.compare_tiles

    def compare_tiles_spy(tiled_df, are_linked):
        tiled_df, count = materialize_with_count(tiled_df)
        row_counts.append(count)
        return compare_tiles(tiled_df, are_linked)

    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 60_000)
    monkeypatch.setattr(jaccard, "compare_tiles", compare_tiles_spy)
    return row_counts


def test_deduplicating_dense_cluster_scales_linearly(spark, tile_rows):
    rows = [(i, f"{generate_text(1, 150)} page{i}") for i in range(2000)]
    assert_rows(drop_near_duplicates(documents(spark, rows)).select("doc_id"), [(0,)])
    assert sum(tile_rows) < 3 * len(rows)


def test_link_counting_scales_linearly_for_dense_cluster_spanning_batches(
    spark, tile_rows, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    base = generate_text(1, 150)
    outliers = [
        replace_words(base, 20, 50 + i, 100, word=f"stray{i}") for i in range(3)
    ]
    for cluster_size in (400, 1600):
        cluster = [
            replace_words(base, i % 150, word=f"w{i}") for i in range(cluster_size)
        ]
        rows = list(enumerate([*cluster, *outliers, cluster[0], cluster[0]]))
        actual = jaccard_join(documents(spark, rows)).collect()
        if cluster_size == 400:
            assert_rows(actual, brute_force_deduplicate(rows))
    assert {row.class_id for row in actual} == {0}
    assert 0 < tile_rows[1] < 6 * tile_rows[0] and tile_rows[1] < 6 * len(rows)


def test_text_similar_to_one_member_joins_dense_cluster(spark, tile_rows):
    base = generate_text(1, 150)
    cluster = [f"{base} {generate_text(1000 + i, 12)}" for i in range(400)]
    border_texts = [f"{cluster[i]} {generate_text(2000 + i, 36)}" for i in range(15)]
    near_misses = [f"{cluster[i]} {generate_text(3000 + i, 42)}" for i in range(15, 30)]
    rows = list(
        enumerate([*border_texts, *cluster, *near_misses, None, generate_text(2, 50)])
    )
    expected = [
        (doc_id,) for doc_id, *_, is_kept in brute_force_deduplicate(rows) if is_kept
    ]
    assert len(expected) == 1 + len(near_misses) + 2
    assert_rows(drop_near_duplicates(documents(spark, rows)).select("doc_id"), expected)
    assert len(tile_rows) == 2


def test_prefix_collision_rate_matches_recall_assumption():
    texts = [generate_text(seed, 94) for seed in range(300)]
    differences = get_cluster_labels(texts) ^ get_cluster_labels(
        [replace_words(text, 20, 60) for text in texts]
    )
    for level, depth in enumerate(LSHForest().depths):
        matches = (differences >> 8 * level == 0).sum(axis=1)
        assert matches.mean() == pytest.approx(LSHForest().trees * 0.8**depth, rel=0.04)
        assert matches.min() >= LSHForest().sure_trees(depth)


def test_search_shortens_prefixes_to_avoid_dense_buckets(spark):
    lsh_forest = LSHForest()
    bucket_size = 2 * forest.DENSE_CLUSTER_SIZE
    labels = np.random.default_rng(0).integers(
        -(2**62), 2**62, (bucket_size + 2, lsh_forest.trees)
    )
    labels[:, :3], labels[1] = labels[0, :3], labels[0]
    labels_df = make_df(
        spark, "node bigint, labels array<bigint>", enumerate(labels.tolist())
    )

    depth = next(
        depth for depth in lsh_forest.depths if lsh_forest.sure_trees(depth) > 3
    )
    assert depth < lsh_forest.depths[0]
    n_probes = lsh_forest.trees - lsh_forest.sure_trees(depth) + 1
    actual = lsh_forest.search(labels_df).selectExpr(
        "node", "size(filter(branches, b -> b.is_probed))", "home"
    )
    assert_rows(actual, [(0, n_probes, 0), (1, n_probes, 0)])


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="too few"):
        LSHForest(threshold=0.3, trees=8)


def test_report_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        near_duplicate_classes(spark, tiny_dir), "near_duplicate_classes", tiny_dir
    )
