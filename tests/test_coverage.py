"""Test greedy max coverage and set overlap against pure-Python reference implementations."""

import random
from itertools import combinations

import pytest

from tallyard.operators import coverage, overlap
from tallyard.operators.overlap import find_overlapping_sets
from tallyard.plans.audiences import campaigns
from tallyard.sources.tables import get_table_path
from tests.support import assert_rows, make_df, read_published_csv

MEMBERS_SCHEMA = "plan bigint, owner bigint, member bigint"
PLAN_COLUMNS = "plan", "pick_no", "owner", "size", "gain", "reached", "reachable"


def compute_greedy_plan(
    plan_id: int, sets: dict[int, set], max_picks: int
) -> list[tuple]:
    rows, covered, universe = [], set(), set().union(*sets.values())
    while len(rows) < max_picks and covered != universe:
        owner = max(sorted(sets), key=lambda key: len(sets[key] - covered))
        size = len(sets[owner])
        gain = len(sets[owner] - covered)
        covered |= sets[owner]
        rows.append(
            (plan_id, len(rows) + 1, owner, size, gain, len(covered), len(universe))
        )
    return rows


def members(spark, plans: list[dict[int, set]]):
    rows = [
        (i, owner, member)
        for i, sets in enumerate(plans)
        for owner in sets
        for member in sets[owner]
    ]
    return make_df(spark, MEMBERS_SCHEMA, rows)


def generate_random_sets(
    seed: int, num_sets: int, universe_size: int
) -> dict[int, set]:
    """Generate random sets that all contain member 0, simulating a crawler in every audience."""
    rng = random.Random(seed)
    return {
        key: {0, *rng.sample(range(universe_size), rng.randint(1, 25))}
        for key in range(num_sets)
    }


def test_max_coverage_matches_sequential_greedy(spark, either_join):
    plans = [
        generate_random_sets(0, 40, 70),
        generate_random_sets(1, 40, 600),
        {key: {1, 2, 3} for key in range(9)} | {20: {4}, -5: {5}},
        {key: set(range(key + 1)) for key in range(12)},
        {key: set(range(key, key + 4)) for key in range(14)},
    ]
    expected = [
        row for i, sets in enumerate(plans) for row in compute_greedy_plan(i, sets, 5)
    ]
    assert_rows(
        coverage.greedy_max_coverage(members(spark, plans), 5).select(*PLAN_COLUMNS),
        expected,
    )


def test_low_overlap_sets_need_far_fewer_passes_than_picks(spark, monkeypatch):
    sets = generate_random_sets(2, 80, 5000)
    calls = []
    original_fn = coverage._first_reached
    monkeypatch.setattr(
        coverage, "_first_reached", lambda *args: calls.append(1) or original_fn(*args)
    )
    actual_df = coverage.greedy_max_coverage(members(spark, [sets]), 20)
    assert_rows(actual_df.select(*PLAN_COLUMNS), compute_greedy_plan(0, sets, 20))
    assert len(calls) <= 7


def test_max_coverage_rejects_zero_picks(spark):
    with pytest.raises(ValueError, match="at least one pick"):
        coverage.greedy_max_coverage(members(spark, []), 0)


def test_campaign_job_respects_pick_limit(spark, tiny_dir, tmp_path):
    tables = {"audiences": "audiences", "hits": "behavior_hits"}
    paths = {name: get_table_path(tiny_dir, table) for name, table in tables.items()}
    campaigns.run_audience_campaign_plan(spark, **paths, output=str(tmp_path), picks=2)
    assert {
        row.pick_no for row in read_published_csv(spark, tmp_path, "plans").collect()
    } == {"1", "2"}


def test_overlaps_match_brute_force_at_threshold_boundaries(spark, either_join):
    spans = [
        (0, 10),
        (0, 20),
        (0, 21),
        (100, 115),
        (105, 120),
        (105, 121),
        (200, 209),
        (200, 210),
    ]
    sets = [set(range(*span)) for span in [*spans, *spans[:2], spans[0], spans[6]]]
    sets += generate_random_sets(3, 40, 30).values()
    expected = [
        (id_a, id_b, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= 10 and 2 * len(a & b) >= len(a | b)
    ]
    assert {(0, 1, 10, 20, 10, 0.5), (3, 4, 15, 15, 10, 0.5)} < set(expected)
    members_df = members(spark, [dict(enumerate(sets))]).drop("plan")
    assert_rows(find_overlapping_sets(members_df, 10, 0.5), expected)


def test_low_overlap_pairs_are_pruned_before_exact_comparison(spark):
    rng = random.Random(7)
    sets = {owner: set(rng.sample(range(2_000), 100)) for owner in range(60)}
    sets[60] = set(sorted(sets[0])[:80])
    pairs_df = overlap._find_similar_pairs(members(spark, [sets]).drop("plan"), 10, 0.5)
    assert_rows(pairs_df.select("owner", "other", "shared"), [(60, 0, 80)])


@pytest.mark.parametrize("least, similarity", [(1, 0.0), (3, 1 / 3), (1, 0.7)])
def test_overlaps_match_brute_force_at_other_thresholds(spark, least, similarity):
    rng = random.Random(8)
    sets = [set(rng.sample(range(24), rng.randrange(1, 22))) for _ in range(80)]
    expected = [
        (id_a, id_b, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= least and len(a & b) / len(a | b) >= similarity
    ]
    members_df = members(spark, [dict(enumerate(sets))]).drop("plan")
    assert_rows(find_overlapping_sets(members_df, least, similarity), expected)
