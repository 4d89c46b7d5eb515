"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyard.llm import descent, embeddings
from tallyard.llm.descent import Descent, build_neighbor_graph
from tallyard.llm.embeddings import link_embeddings
from tallyard.llm.hyperplanes import partition_into_cells
from tallyard.llm.reports import embedding_components
from tallyard.llm.tables import SCHEMAS
from tests.llm.support import label_connected_components, with_conflicting_columns
from tests.support import make_arrow_table, assert_rows, make_df


def sample_vectors_around(
    rng, center: np.ndarray, count: int, noise: float
) -> list[list[float]]:
    vectors = center + rng.normal(0, noise, (count, len(center)))
    return vectors.astype(np.float32).tolist()


def brute_force_deduplicate(rows: list[tuple]) -> list[tuple]:
    unit_vectors = {}
    for i, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            unit_vectors[i] = (label, len(values)), values / np.linalg.norm(values)
    edges = [
        (i, j)
        for i, (space_i, vector_i) in unit_vectors.items()
        for j, (space_j, vector_j) in unit_vectors.items()
        if i < j and space_i == space_j and vector_i @ vector_j >= 0.98
    ]
    components = label_connected_components([row[0] for row in rows], edges)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, min_id, degree in components
    ]


def test_edges_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(descent, "MAX_LEAF", 80)
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(5, 32))
    angles = np.linspace(0, 1.5, 12)[:, None]
    vectors = [
        *sample_vectors_around(rng, np.zeros(32), 200, 1),
        *sample_vectors_around(rng, centers[0], 2, 0.05),
        *sample_vectors_around(rng, centers[1], 20, 0.05),
        *sample_vectors_around(rng, centers[2], 150, 0.13),
        *(np.cos(angles) * centers[3] + np.sin(angles) * centers[4])
        .astype(np.float32)
        .tolist(),
    ]
    rows = [(1000 - i, vector, 1) for i, vector in enumerate(vectors)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [(2000 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (3000 + i, vectors[200], label) for i, label in enumerate([1, 1, 2, None, None])
    ]
    rows += [
        (4000, [3e38, 3e38], 1),
        (4001, [1e-40, 1e-40], 1),
        (None, [2.0, 2.0], 1),
        rows[230],
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, SCHEMAS["embeddings"], rows)
    )

    expected = brute_force_deduplicate(rows)
    assert max(row[1] for row in expected) > 2 * Descent().max_neighbors
    assert_rows(link_embeddings(embeddings_df).drop("audited_recall"), expected)


def test_single_edge_connects_two_clusters_with_full_neighbor_lists(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 150)
    rng, axes = np.random.default_rng(3), np.eye(16)

    def rotate_first_axis(angle: float, target_axis: int = 1) -> np.ndarray:
        return math.cos(angle) * axes[0] + math.sin(angle) * axes[target_axis]

    # An edge spans at most 0.2003 radians, so only the vectors at 0.1 and 0.29 bridge the clusters.
    vectors = [
        *sample_vectors_around(rng, rotate_first_axis(0), 400, 0.002),
        *sample_vectors_around(rng, rotate_first_axis(0.39), 400, 0.002),
        *(rotate_first_axis(angle).tolist() for angle in (0.1, 0.29)),
        *(
            rotate_first_axis(0.204, target_axis).tolist()
            for target_axis in range(2, 16)
        ),
    ]
    rows = [(i, np.float32(vector).tolist(), 1) for i, vector in enumerate(vectors)]
    expected = brute_force_deduplicate(rows)
    assert {row[2] for row in expected if row[0] < 802} == {0}
    result_df = link_embeddings(make_df(spark, SCHEMAS["embeddings"], rows))
    assert_rows(result_df.drop("audited_recall"), expected)


def test_finds_sparse_edges_in_cluster_exceeding_max_leaf_size(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(descent, "MAX_LEAF", 16)
    vectors = sample_vectors_around(np.random.default_rng(4), np.ones(64), 500, 0.19)
    rows = [(i, vector, 1) for i, vector in enumerate(vectors)]
    expected = brute_force_deduplicate(rows)
    assert 0 < max(row[1] for row in expected) < Descent().max_neighbors
    result_df = link_embeddings(
        make_df(spark, SCHEMAS["embeddings"], rows), Descent(max_steps=1)
    )
    assert_rows(result_df.drop("audited_recall"), expected)


def test_nn_descent_finds_edges_missing_from_initial_neighbor_lists(spark, caplog):
    rng = np.random.default_rng(2)
    vectors = np.array(sample_vectors_around(rng, np.zeros(4), 600, 1))
    rows = [(node, 0, vector) for node, vector in enumerate(vectors.tolist())]
    points = make_df(spark, "node bigint, space bigint, vector array<float>", rows)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_edges = {
        (a, b)
        for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.98).tolist()
        if a != b
    }

    caplog.set_level("INFO", descent.__name__)
    graph = build_neighbor_graph(points, Descent(tables=2))
    found_edges = {(row.node, row.neighbor) for row in graph.links.collect()}
    from_leaves, from_neighbors, *_ = (record.args[-1] for record in caplog.records)
    assert from_leaves < from_neighbors
    assert 0.99 <= graph.recall == len(found_edges) / len(true_edges)
    assert found_edges <= true_edges


def test_comparisons_scale_near_linearly_for_anisotropic_vectors(
    spark, monkeypatch, tmp_path
):
    original_offers = descent._offers
    comparison_counts = []

    def counting_offers(settings, members, vectors):
        sizes = members.select("pivot", "node").distinct().groupBy("pivot").count()
        comparison_counts[-1] += sizes.selectExpr(
            "zeroifnull(sum(count * count))"
        ).first()[0]
        return original_offers(settings, members, vectors)

    monkeypatch.setattr(descent, "_offers", counting_offers)
    monkeypatch.setattr(
        embeddings, "compare_tiles", lambda *_: pytest.fail("tiles were used")
    )
    for count in (3000, 12_000):
        rng = np.random.default_rng(count)
        # Pairwise cosine similarity is about 0.5; only the injected near-duplicates reach 0.98.
        vectors = 1 + rng.normal(size=(count, 64))
        vectors[1::20] = vectors[::20] + rng.normal(0, 0.15, (count // 20, 64))
        rows = [(i, vector, 1) for i, vector in enumerate(np.float32(vectors).tolist())]
        (input_dir := tmp_path / str(count)).mkdir()
        pq.write_table(
            make_arrow_table(SCHEMAS["embeddings"], rows),
            input_dir / "embeddings.parquet",
        )
        comparison_counts.append(0)
        expected = [
            (i, int(i % 20 < 2), i - (i % 20 == 1), i % 20 != 1, 1.0)
            for i in range(count)
        ]
        assert_rows(embedding_components(spark, str(input_dir)), expected)
    assert comparison_counts[1] < 5 * comparison_counts[0]


def test_cell_size_limit_holds_for_tightly_clustered_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [
        *sample_vectors_around(rng, np.zeros(8), 200, 1),
        *sample_vectors_around(rng, np.ones(8), 500, 0.001),
        *([2.0**power] * 8 for power in range(-50, 50)),
    ]
    rows = [(node, 0, vector) for node, vector in enumerate(vectors)] + [
        (800, 1, [1.0])
    ]
    points = make_df(spark, "node bigint, group bigint, vector array<float>", rows)
    cells = partition_into_cells(points, size=10, limit=30, tables=2)
    assert_rows(cells.groupBy("node").count(), [(node, 2) for node in range(801)])
    assert max(row["count"] for row in cells.groupBy("cell").count().collect()) <= 30


def test_audited_recall_is_null_when_sample_has_no_edges(spark):
    vectors = sample_vectors_around(np.random.default_rng(6), np.zeros(32), 300, 1)
    rows = [
        (i, vector, 1)
        for i, vector in enumerate([*vectors, [0.01 + x for x in vectors[0]]])
    ]
    result_df = link_embeddings(
        make_df(spark, SCHEMAS["embeddings"], rows), Descent(audit_rows=3)
    )
    assert_rows(result_df, [(*row, None) for row in brute_force_deduplicate(rows)])
    assert result_df.dtypes[-1] == ("audited_recall", "double")


def test_empty_table(spark):
    assert_rows(link_embeddings(make_df(spark, SCHEMAS["embeddings"], [])), [])
