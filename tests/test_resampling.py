import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from tallyard.plans.fraud import datasets
from tallyard.sources.releases import read_current_table
from tests import brute_force
from tests.support import assert_rows, read_published_csv, read_stored_rows

POINTS_SCHEMA = "id bigint, vector array<double>"


def vectors(data_dir: str, is_fraud: int) -> dict[int, list[float]]:
    rows = [
        row
        for row in read_stored_rows(data_dir, "card_transactions")
        if row["is_fraud"] == is_fraud
    ]
    return {row["txn_id"]: [row[name] for name in datasets.FEATURES] for row in rows}


@pytest.fixture(scope="module")
def odd_points():
    """Return grid points with many tied distances, a cluster of duplicates and two outliers."""
    grid = np.random.default_rng(0).integers(0, 7, (260, 3)).astype(float).tolist()
    return dict(
        enumerate([*grid, *[[2.0, 2.0, 0.0]] * 130, [1e6, 0.0, -0.0], [-1e6, 5.0, 5.0]])
    )


def validate_and_measure_recall(neighbor_rows: list, points: np.ndarray) -> float:
    """Validate k-NN results and return recall against brute force for the first 1,500 points."""
    ids, ranks, neighbor_ids, distances = map(np.array, zip(*sorted(neighbor_rows)))
    assert (ids == np.arange(len(points)).repeat(5)).all() and (ranks[4::5] == 5).all()
    assert len({*zip(ids, neighbor_ids)}) == len(ids) and (ids != neighbor_ids).all()
    assert np.allclose(
        distances, np.linalg.norm(points[ids] - points[neighbor_ids], axis=1)
    )
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 5)[5]
        for point in points[:1500]
    ]
    return (
        distances.reshape(-1, 5)[:1500].T <= np.array(kth_distances) * (1 + 1e-12)
    ).mean()


def test_scaled_oversampling_selects_neighbors_by_standardized_distance(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    frauds = vectors(data_dir, 1)
    stddevs = np.std(list(frauds.values()), axis=0)
    exact_neighbors = brute_force.find_nearest_neighbors(
        {key: (vec / stddevs).tolist() for key, vec in frauds.items()}
    )
    exact_pairs = {(key, neighbor_id) for key, _, neighbor_id, _ in exact_neighbors}
    synthetic_rows = (
        datasets.fraud_oversample_scaled(spark, data_dir)
        .filter("copy_no > 0")
        .collect()
    )
    assert len(synthetic_rows) + len(frauds) == math.ceil(
        len(frauds) * datasets.FRAUD_OVERSAMPLE_RATIO
    )
    assert (
        np.mean(
            [(row.txn_id, row.neighbor_id) in exact_pairs for row in synthetic_rows]
        )
        >= 0.9
    )
    for row in synthetic_rows:
        base = np.array(frauds[row.txn_id])
        neighbor = np.array(frauds[row.neighbor_id])
        assert np.allclose(row.features, base + row.gap * (neighbor - base))


def test_exact_and_approximate_fraud_neighbors_agree_with_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = brute_force.find_nearest_neighbors(vectors(data_dir, 1))
    assert_rows(datasets.fraud_nearest_neighbors(spark, data_dir), expected)
    approx_pairs = {
        row[::2] for row in datasets.fraud_neighbors_approx(spark, data_dir).collect()
    }
    assert len(approx_pairs) == len(expected)
    assert len(approx_pairs & {row[::2] for row in expected}) >= 0.9 * len(expected)


def test_synthetic_frauds_interpolate_between_base_and_neighbor(spark, data_dir):
    frauds = vectors(data_dir, 1)
    non_frauds = vectors(data_dir, 0)
    rows = datasets.fraud_oversample(spark, data_dir).collect()
    synthetic_rows = [row for row in rows if row.copy_no]
    assert {
        row.txn_id: row.features for row in rows if not row.copy_no
    } == frauds | non_frauds
    assert len({row[:2] for row in rows}) == len(rows)
    assert len(synthetic_rows) + len(frauds) == math.ceil(
        Fraction(500 * len(frauds), 102)
    )

    rank_by_pair = {
        (key, neighbor_id): rank
        for key, rank, neighbor_id, _ in brute_force.find_nearest_neighbors(frauds)
    }
    assert {rank_by_pair[row.txn_id, row.neighbor_id] for row in synthetic_rows} == {
        1,
        2,
        3,
        4,
        5,
    }
    for row in synthetic_rows:
        base = np.array(frauds[row.txn_id])
        neighbor = np.array(frauds[row.neighbor_id])
        assert row.is_fraud == 1 and 0 <= row.gap < 1
        assert row.features == pytest.approx(base + row.gap * (neighbor - base))
    assert set(Counter(row.txn_id for row in synthetic_rows).values()) == {3, 4}
    assert abs(np.mean([row.gap for row in synthetic_rows]) - 0.5) < 1.5 / math.sqrt(
        len(synthetic_rows)
    )


def test_undersampling_keeps_all_frauds_and_ten_percent_of_non_frauds(spark, data_dir):
    frauds = vectors(data_dir, 1)
    non_frauds = vectors(data_dir, 0)
    rows = datasets.fraud_undersample(spark, data_dir).collect()
    class_counts = Counter(row.is_fraud for row in rows)
    assert class_counts == {1: len(frauds), 0: math.ceil(len(non_frauds) / 10)}
    assert all(
        (frauds if row.is_fraud else non_frauds).pop(row.txn_id) == row.features
        for row in rows
    )


def test_train_test_split_has_no_class_bias_even_after_undersampling(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    full_df = datasets.fraud_train_test_split(spark, data_dir)
    for split_df in (
        full_df,
        datasets.with_split(datasets.fraud_undersample(spark, data_dir)),
    ):
        counts = {
            row[:2]: row[2]
            for row in split_df.groupBy("is_fraud", "split").count().collect()
        }
        test_count = counts[0, "test"] + counts[1, "test"]
        assert test_count == math.ceil(Fraction(3, 10) * sum(counts.values()))
        fraud_count = counts[1, "test"] + counts[1, "train"]
        assert (
            abs(counts[1, "test"] - 0.3 * fraud_count) <= 2 * math.sqrt(fraud_count) + 1
        )


def test_sampling_jobs_publish_rows_and_counts(spark, tiny_dir, tmp_path):
    paths = {
        "transactions": f"{tiny_dir}/card_transactions.parquet",
        "output": str(tmp_path),
    }
    fraud_count = len(vectors(tiny_dir, 1))
    non_fraud_count = len(vectors(tiny_dir, 0))

    datasets.run_fraud_train_test_split(spark, **paths)
    splits = {
        name: read_current_table(spark, str(tmp_path), name)
        for name in ("train", "test")
    }
    assert_rows(
        read_published_csv(spark, tmp_path, "sizes"),
        [(name, str(df.count())) for name, df in splits.items()],
    )
    assert_rows(
        splits["train"].union(splits["test"]),
        spark.read.parquet(paths["transactions"]).collect(),
    )

    datasets.run_fraud_undersample(spark, **paths)
    expected_counts = [
        ("0", str(math.ceil(non_fraud_count / 10))),
        ("1", str(fraud_count)),
    ]
    assert_rows(read_published_csv(spark, tmp_path, "class_counts"), expected_counts)

    datasets.run_fraud_oversample(spark, **paths)
    expected_counts = [
        ("0", str(non_fraud_count)),
        ("1", str(math.ceil(fraud_count * datasets.FRAUD_OVERSAMPLE_RATIO))),
    ]
    assert_rows(read_published_csv(spark, tmp_path, "class_counts"), expected_counts)
