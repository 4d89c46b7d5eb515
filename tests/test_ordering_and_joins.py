import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from tallyard.operators import joins, partitioning, quantiles, sampling
from tallyard.operators.keyed import find_missing_keys, latest_per_key, update_by_key
from tallyard.operators.ordering import (
    take_first_n,
    with_position,
    with_running_max,
    with_running_sum,
)
from tests.support import assert_rows, make_df, get_query_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_rows(count=600):
    """Return skewed (group, id, value) rows: about half share a group and a third share a value."""
    rng = random.Random(1)
    groups = ["hot"] * 3 + ["a", "b", None]
    return [
        (rng.choice(groups), key, rng.choice([7, None, rng.randrange(50)]))
        for key in range(count)
    ]


def test_running_sum_spans_range_partitions_and_keeps_null_group(spark):
    rows = generate_skewed_rows()
    df = make_df(spark, "g string, id int, v int", rows)
    expected = [
        (
            group,
            key,
            value,
            sum(v or 0 for g, other_key, v in rows if g == group and other_key < key),
            sum(v or 0 for g, _, v in rows if g == group),
        )
        for group, key, value in rows
    ]
    assert_rows(with_running_sum(df, col("v"), ["id"], ["g"]), expected)


def test_with_position_breaks_ties_on_frequent_value_by_key(spark):
    rows = generate_skewed_rows()
    ranked_df = with_position(
        make_df(spark, "g string, id int, v int", rows), ["v", "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2] is not None, row[2], row[1]))
    assert_rows(ranked_df, [(*row, i, len(rows)) for i, row in enumerate(sorted_rows)])


def test_with_position_sorts_by_code_point_with_special_characters_in_range_bounds(
    spark,
):
    # Synthetic edge-case strings.
    fragments = ["", '"', "\\", "\n", "a", "B", "é", "\uffff", "😀"]
    texts = sorted({first + second for first in fragments for second in fragments})
    ranked_df = with_position(make_df(spark, "text string", zip(texts)), ["text"])
    assert_rows(ranked_df, [(text, i, len(texts)) for i, text in enumerate(texts)])


def test_with_position_spreads_single_group_across_partitions(spark):
    ranked_df = with_position(
        spark.range(50_000).withColumn("g", lit("hot")), ["id"], ["g"]
    )
    partitions = (
        ranked_df.where("position = id").groupBy(spark_partition_id()).count().collect()
    )
    sizes = [row_count for _, row_count in partitions]
    assert sum(sizes) == 50_000 and max(sizes) < 15_000


def test_with_position_sorts_only_ranges_near_requested_quantile(spark):
    rows = with_position(spark.range(50_000), ["id"], near=[0.5]).collect()
    assert all(row.position == row.id and row.total == 50_000 for row in rows)
    assert {24_999, 25_000} <= {row.id for row in rows} and len(rows) < 5_000


def test_running_max_forward_fills_across_all_null_ranges(spark):
    rows = [("hot", key, {3: "first", 450: ""}.get(key)) for key in range(500)] + [
        ("z", 9, None)
    ]
    df = make_df(spark, "g string, id int, v string", rows)
    max_exprs = {"last": when(col("v").isNotNull(), struct("id", "v"))}
    filled_df = with_running_max(df, max_exprs, ["id"], ["g"]).select(
        "g", "id", "last.v"
    )
    expected = [
        ("hot", key, "" if key > 450 else "first" if key > 3 else None)
        for key in range(500)
    ]
    assert_rows(filled_df, [*expected, ("z", 9, None)])


def test_take_first_n_ranks_rows_and_returns_at_most_n(spark):
    df = make_df(spark, "name string, n int", [("b", 2), ("a", 2), ("c", 9)])
    order_by = [-col("n"), col("name")]
    assert_rows(take_first_n(df, order_by, 2, "rank"), [(1, "c", 9), (2, "a", 2)])
    assert take_first_n(df, order_by, 10, "rank").count() == 3


def test_exact_quartiles_match_numpy(spark):
    rows = [*generate_skewed_rows(), ("single", 0, 4), ("pair", 0, 1), ("pair", 1, 2)]
    counts_df = quantiles.value_counts(
        make_df(spark, "g string, id int, v int", rows), "v", ["g"]
    )
    samples = {
        group: [v for g, _, v in rows if g == group and v is not None]
        for group, _, _ in rows
    }
    expected = [
        (g, *np.quantile(values, [0.25, 0.5, 0.75]).tolist())
        for g, values in samples.items()
    ]
    assert_rows(quantiles.exact_quartiles(counts_df, ["g"]), expected)


@pytest.mark.parametrize("count", [2, 5, 102])
def test_quartile_scores_match_pandas_qcut(spark, count):
    values = random.Random(count).sample(range(1000), count)
    df = make_df(spark, "id int, v int", enumerate(values))
    cuts = quantiles.QuartileCuts.exact(df, ["v"], "id")
    scored_df = df.select(
        "id", cuts.score("v", split_ties=True), cuts.score("v", split_ties=False)
    )
    labels = (pd.qcut(values, 4, labels=False) + 1).tolist()
    assert_rows(scored_df, [(key, label, label) for key, label in enumerate(labels)])


def test_equal_values_share_a_score_unless_ties_are_split(spark):
    df = spark.range(8).withColumn("v", lit(3))
    cuts = quantiles.QuartileCuts.exact(df, ["v"], "id")
    scored_df = df.select(
        "id", cuts.score("v", split_ties=True), cuts.score("v", split_ties=False)
    )
    assert_rows(scored_df, [(key, key // 2 + 1, 1) for key in range(8)])


def test_estimated_quartiles_are_balanced_when_table_exceeds_sample_size(spark):
    df = spark.range(400_000).withColumn("v", col("id") % 3)
    cuts = quantiles.QuartileCuts.estimated(df, ["v"], "id")
    sizes = dict(df.groupBy(cuts.score("v", split_ties=True)).count().collect())
    assert sizes == pytest.approx(dict.fromkeys(range(1, 5), 100_000), abs=4_000)


def test_lookup_join_matches_regular_join(spark, either_join):
    large_df = make_df(spark, "g string, id int, v int", generate_skewed_rows())
    lookup_df = make_df(
        spark, "g string, label int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    for how in ("inner", "left"):
        assert_rows(
            joins.lookup_join(large_df, lookup_df, ["g"], how),
            large_df.join(lookup_df, "g", how).collect(),
        )


def test_lookup_is_broadcast_only_within_session_threshold(spark, settings):
    lookup = joins.Lookup(
        spark.range(2_000).withColumn("text", repeat(lit("x"), 1_000))
    )
    for threshold, is_salted in [("3MB", False), ("1m", True), ("-1", True)]:
        settings("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert (
            "_salt" in get_query_plan(lookup.join_to(spark.range(9), ["id"]))
        ) == is_salted


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different rows", "copies"]
)
def test_salted_join_spreads_hot_key_across_partitions(spark, columns):
    join_key = greatest(col("id") - 6_000, lit(0))
    large_df = (
        spark.range(9_000, numPartitions=48).withColumn("key", join_key).select(columns)
    )
    lookup_df = spark.range(3_000).select(col("id").cast("int").alias("key"))
    joined_df = joins.salted_join(large_df, lookup_df, ["key"])
    sizes = [
        row_count
        for _, row_count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 9_000 and max(sizes) < 3_000


def test_task_count_scales_with_workload_up_to_cluster_limit(spark, settings):
    settings("spark.sql.shuffle.partitions", "50000")
    counts = [
        partitioning.choose_task_count(spark, workload, 10, 100)
        for workload in (0, 10, 10**6, 10**15)
    ]
    assert counts == [1, 1, 10_000, 50_000]


def test_applies_latest_change_per_key_and_finds_missing_keys(spark):
    target_df = make_df(
        spark, "id int, name string, note string", [(1, "a", None), (2, "b", "x")]
    )
    changes_df = make_df(
        spark, "id int, name string, at int", [(1, "old", 1), (1, None, 2), (9, "z", 1)]
    )
    latest_df = latest_per_key(changes_df, ["id"], ["at"]).drop("at")
    assert_rows(
        update_by_key(target_df, latest_df, "id", "hit"),
        [(1, None, None, True), (2, "b", "x", False)],
    )
    assert_rows(find_missing_keys(target_df, changes_df, "id"), [(9,)])


@pytest.mark.parametrize("count, expected", [(0, 0), (1, 1), (10, 3), (5_001, 1_501)])
def test_exact_sample_size_rounds_up(spark, count, expected):
    df = spark.range(count)
    assert (
        df.where(
            sampling.exact_sample_condition(df, ["id"], Fraction(3, 10), 0, "t")
        ).count()
        == expected
    )


def test_split_depends_on_seed_but_not_on_partitioning_or_pass_count(
    spark, monkeypatch
):
    def collect_test_ids(df, seed):
        label = sampling.split_label(df, ["id"], Fraction(3, 10), seed)
        return {row.id for row in df.where(label == "test").collect()}

    baseline_ids = collect_test_ids(spark.range(20_000), 0)
    monkeypatch.setattr(sampling, "SORTABLE_ROWS", 1)
    assert (
        collect_test_ids(spark.range(19_999, -1, -1).repartition(5), 0) == baseline_ids
    )
    assert len(
        collect_test_ids(spark.range(20_000), 1) & baseline_ids
    ) == pytest.approx(1_800, abs=150)
    assert all(
        abs(size - 600) < 90
        for size in Counter(key // 2_000 for key in baseline_ids).values()
    )


def test_salted_join_supports_array_keys_and_map_columns(spark):
    large_df = spark.range(3).selectExpr(
        "array(id % 2) AS key", "map('id', id) AS extra"
    )
    lookup_df = make_df(spark, "key array<bigint>, name string", [([0], "even")])
    joined_df = joins.salted_join(large_df, lookup_df, ["key"], "left")
    assert_rows(
        joined_df.selectExpr("extra.id", "name"), [(0, "even"), (1, None), (2, "even")]
    )


def test_has_hot_key_flags_only_frequent_keys(spark):
    keys_df = spark.range(200_000).selectExpr("if(id % 200 < 3, id % 200, id) AS key")
    assert_rows(
        keys_df.where(partitioning.has_hot_key(keys_df, ["key"])).distinct(),
        zip(range(3)),
    )
