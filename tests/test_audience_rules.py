import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit

from tallyard.functions.json_text import load_nested
from tallyard.operators import circuits
from tallyard.operators.rules import explode_rule_leaves
from tallyard.plans.audiences import membership, sketches, taxonomy
from tallyard.sources.releases import get_current_path, read_current_table
from tests import brute_force
from tests.support import assert_rows, make_df, get_query_plan, read_stored_rows


def make_leaf(
    behavior: int, operator: str | None = None, name: str | None = None
) -> dict:
    behavior = {"behavior": {"id": str(behavior), "name": name}}
    return {"operator": operator, "component": [], "complexAudienceBehavior": behavior}


def rule(*items: dict) -> str:
    return json.dumps({"component": items})


def generate_rule_items(rng: random.Random, depth: int) -> list[dict]:
    items = []
    for i in range(rng.randint(1, 4)):
        operator = rng.choice(["AND", "OR"]) if i else None
        if depth and rng.random() < 0.4:
            items.append(
                {"operator": operator, "component": generate_rule_items(rng, depth - 1)}
            )
        else:
            items.append(make_leaf(rng.randrange(9), operator))
    return items


@pytest.fixture(scope="module")
def odd_case():
    """Return random and edge-case rules, plus hits for one profile per subset of behaviors 0-6."""
    rng = random.Random(3)
    nested_items = [make_leaf(0)]
    for level in range(200):
        nested_items = [
            make_leaf(level % 3),
            {"operator": ("AND", "OR")[level % 2], "component": nested_items},
        ]
    rules = [rule(*generate_rule_items(rng, 3)) for _ in range(150)]
    rules += [None, "", "{}", rule(), rule(make_leaf(1))[:-3], rule(*nested_items)]
    rules += [
        rule(
            make_leaf(0),
            *[make_leaf(i % 7, ("AND", "OR")[i % 3 == 0]) for i in range(150)],
        )
    ]
    # AND chains at and one over the clause limit of a bitmask word, then an OR of ANDs far over it.
    rules += [
        rule(make_leaf(0), *[make_leaf(i % 3, "AND") for i in range(num_ands)])
        for num_ands in (62, 63)
    ]
    pairs = [[make_leaf(i), make_leaf((i + 2) % 7, "AND")] for i in range(7)]
    rules += [
        rule(make_leaf(8), *[{"operator": "OR", "component": pair} for pair in pairs])
    ]
    audiences = [
        {"audience_id": audience_id, "rule_json": text}
        for audience_id, text in enumerate(rules)
    ]
    start_ts = datetime(2019, 1, 1)
    hits = [
        {
            "profile_id": profile_id,
            "behavior_id": behavior_id,
            "hit_ts": start_ts + timedelta(day),
        }
        for profile_id in range(128)
        for behavior_id in range(7)
        for day in rng.sample(range(99), 2)
        if profile_id >> behavior_id & 1
    ]
    hits += [
        hits[0] | {column: None} for column in ("profile_id", "behavior_id", "hit_ts")
    ]
    return audiences, hits


@pytest.fixture(scope="module")
def stored(data_dir):
    return read_stored_rows(data_dir, "audiences"), read_stored_rows(
        data_dir, "behavior_hits"
    )


def to_membership_pairs(entries: dict) -> list[tuple]:
    return [
        (audience_id, profile_id)
        for audience_id, members in entries.items()
        for profile_id in members
    ]


def test_operators_apply_left_to_right(spark):
    rule_json = rule(make_leaf(1), make_leaf(2, "OR"), make_leaf(3, "AND"))
    audiences = make_df(
        spark, "audiences", [{"audience_id": 5, "rule_json": rule_json}]
    )
    hits = make_df(
        spark,
        "profile_id bigint, behavior_id bigint",
        [(10, 1), (11, 1), (11, 3), (12, 3)],
    )
    assert_rows(membership.members(audiences, hits), [(5, 11)])


def test_parses_and_narrows_deeply_nested_rule(spark):
    level_prefix = f'{{"operator":"OR","component":[{json.dumps(make_leaf(1))},'
    nested_rule = f'{{"component":[{level_prefix * 10_000}{json.dumps(make_leaf(2, "OR"))}{"]}" * 10_000}]}}'
    rules = [(5, 1, nested_rule), (6, 1, nested_rule[:-1]), (7, 1, rule())]
    audiences = make_df(
        spark, "audience_id bigint, client_id bigint, rule_json string", rules
    )
    expected_behaviors = [(5, 1, None, 10_000), (5, 2, None, 1)]
    assert_rows(membership.list_rule_behaviors(audiences), expected_behaviors)
    narrowed = membership.narrowed_rules(audiences, 3)
    assert narrowed.dropna().count() == 1
    hits = make_df(
        spark, "profile_id bigint, behavior_id bigint", [(10, 2), (11, 2), (11, 3)]
    )
    assert_rows(membership.members(narrowed, hits), [(5, 11)])


def test_narrowing_appends_to_top_level_components_regardless_of_other_fields(spark):
    items = json.dumps([make_leaf(1), {"operator": "OR", "component": [make_leaf(2)]}])
    valid_templates = [
        '{"name":"x","component":ITEMS}',
        '{"component":ITEMS,"name":"]}"}',
        '{"component":ITEMS,"tags":[{"a":1}]}',
        '{"meta":{"component":[1]}, "compon\\u0065nt" : ITEMS ,"component2":["component",[]]}\n',
        '{"component":[],"component":ITEMS}',
    ]
    # These rules are intentionally malformed.
    invalid_templates = [
        '{"component":[{broken}]}',
        '{"component":[{}]}',
        '{"tags":ITEMS}',
        "ITEMS",
        "",
    ]
    texts = [
        text.replace("ITEMS", items) for text in valid_templates + invalid_templates
    ]
    rules = [(audience_id, 1, text) for audience_id, text in enumerate([*texts, None])]
    audiences = make_df(
        spark, "audience_id bigint, client_id bigint, rule_json string", rules
    )
    actual = [
        text for *_, text in sorted(membership.narrowed_rules(audiences, 3).collect())
    ]

    behavior = {"behavior": {"id": "3"}, "purchased": True}
    narrowed_items = [
        *json.loads(items),
        {"operator": "AND", "complexAudienceBehavior": behavior},
    ]
    expected = [
        json.loads(text) | {"component": narrowed_items}
        for text in texts[: len(valid_templates)]
    ]
    assert [text and json.loads(text) for text in actual] == expected + [None] * (
        len(invalid_templates) + 1
    )


def test_load_nested_matches_json_loads():
    def try_parse(parser, text: str) -> object:
        try:
            return parser(text)
        except ValueError:
            return ValueError

    valid_json = json.dumps(
        {"a": [[], {"]": '\\"{[ NaN'}, -1.5, None], "": [[True], "é"]}
    )
    # Intentionally corrupt the JSON by replacing one character at a time.
    corrupted = [
        valid_json[:i] + char + valid_json[i + 1 :]
        for i in range(len(valid_json))
        for char in ' "]}['
    ]
    for text in [valid_json, "7", "", *corrupted]:
        assert try_parse(load_nested, text) == try_parse(json.loads, text)


def make_edge_case_tables(spark, audiences: list[dict], hits: list[dict]) -> tuple:
    return make_df(spark, "audiences", audiences), make_df(spark, "behavior_hits", hits)


def test_clauses_are_null_only_for_rules_over_clause_limit(spark, odd_case):
    audiences, _ = odd_case
    leaves = explode_rule_leaves(make_df(spark, "audiences", audiences[-3:]))
    has_clauses = leaves.select("audience_id", col("clauses").isNotNull()).distinct()
    assert [row[1] for row in sorted(has_clauses.collect())] == [True, False, False]


def test_members_of_edge_case_rules_match_brute_force(spark, either_join, odd_case):
    actual = membership.members(*make_edge_case_tables(spark, *odd_case))
    assert_rows(
        actual, to_membership_pairs(brute_force.compute_audience_entries(*odd_case))
    )


@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
def test_sharded_bundles_and_hot_keys_preserve_membership(
    spark, monkeypatch, either_join, odd_case
):
    monkeypatch.setattr(circuits, "BUNDLE_WIRES", 40)
    monkeypatch.setattr(circuits, "JOINED_ROWS_PER_TASK", (1, 50_000))
    monkeypatch.setattr(circuits, "has_hot_key", lambda *_: col("profile_id") > 100)
    actual = membership.members(*make_edge_case_tables(spark, *odd_case))
    assert_rows(
        actual, to_membership_pairs(brute_force.compute_audience_entries(*odd_case))
    )


def test_entries_depending_on_new_hits_match_brute_force(spark, either_join, odd_case):
    audiences, hits = odd_case

    def compute_expected(hit_rows: list[dict]) -> set[tuple]:
        entry_times = brute_force.compute_audience_entries(
            audiences, hit_rows, timed=True
        )
        return {
            (audience_id, profile_id, entry_times[audience_id][profile_id])
            for audience_id, profile_id in to_membership_pairs(entry_times)
        }

    audiences_df, hits_df = make_edge_case_tables(spark, audiences, hits)
    first_hits = hits_df.dropna(subset=["profile_id", "hit_ts"]).groupBy(
        "profile_id", "behavior_id"
    )
    first_hits = first_hits.agg(F.min("hit_ts").alias("first_ts"))

    def compute_actual(is_new):
        flagged_hits = first_hits.withColumn("is_new", is_new)
        return circuits.match_with_start_time(
            flagged_hits, explode_rule_leaves(audiences_df), ["profile_id"]
        )

    assert_rows(compute_actual(lit(True)), compute_expected(hits))
    changed = compute_expected(hits) - compute_expected(
        [hit for hit in hits if hit["behavior_id"] != 4]
    )
    assert (
        changed
        <= set(compute_actual(col("behavior_id") == 4).collect())
        < compute_expected(hits)
    )


def test_broad_behaviors_are_checked_only_for_candidates(
    spark, monkeypatch, either_join, odd_case
):
    monkeypatch.setattr(circuits, "BROAD_SHARE", 0.01)
    audiences, hits = odd_case
    hits = hits + [hit for hit in hits if hit["behavior_id"] in (0, 1)] * 60
    actual = membership.members(*make_edge_case_tables(spark, audiences, hits))
    assert get_query_plan(actual).count("Union") > 2
    assert_rows(
        actual,
        to_membership_pairs(brute_force.compute_audience_entries(audiences, hits)),
    )


def test_small_sketches_give_exact_reach_for_edge_case_rules(spark, odd_case):
    audiences, hits = odd_case
    sketches_df = sketches.behavior_sketches(make_df(spark, "behavior_hits", hits))
    entries = brute_force.compute_audience_entries(audiences, hits)
    estimates = sketches.estimate_reach(
        make_df(spark, "audiences", audiences), sketches_df
    )
    assert_rows(
        estimates,
        [(audience_id, len(members)) for audience_id, members in entries.items()],
    )


def test_saturated_sketches_are_bounded_accurate_and_deterministic(spark):
    hits = spark.range(300_000).select(
        col("id").alias("profile_id"),
        explode(lit([2, 3, 5]).cast("array<bigint>")).alias("behavior_id"),
    )
    hits = hits.filter(col("profile_id") % col("behavior_id") == 0)
    rules = [
        rule(make_leaf(2), make_leaf(3, "AND")),
        rule(make_leaf(2), make_leaf(3, "OR"), make_leaf(5, "AND")),
    ]
    audiences = make_df(spark, "audience_id bigint, rule_json string", enumerate(rules))
    sketches_df = sketches.behavior_sketches(hits)
    estimates = dict(sketches.estimate_reach(audiences, sketches_df).collect())
    assert estimates == pytest.approx({0: 50_000, 1: 40_000}, abs=0.02 * 200_000)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 66_000
    repartitioned_df = sketches.behavior_sketches(hits.repartition(3))
    assert (
        dict(sketches.estimate_reach(audiences, repartitioned_df).collect())
        == estimates
    )


def test_repeated_behavior_uses_name_from_last_leaf(spark):
    nested_item = {
        "operator": "OR",
        "component": [make_leaf(1, name="second"), make_leaf(2, "AND")],
    }
    rule_json = rule(
        make_leaf(1, name="first"), make_leaf(2, "OR", "named"), nested_item
    )
    audiences = make_df(
        spark, "audience_id bigint, rule_json string", [(5, rule_json), (6, "[1]")]
    )
    assert_rows(
        membership.list_rule_behaviors(audiences),
        [(5, 1, "second", 2), (5, 2, None, 2)],
    )


def test_members_and_reach_of_stored_tables_match_brute_force(spark, data_dir, stored):
    entries = brute_force.compute_audience_entries(*stored)
    assert_rows(
        membership.audience_members(spark, data_dir), to_membership_pairs(entries)
    )
    narrowed = [
        row.asDict()
        for row in membership.audience_narrowed_rules(spark, data_dir).collect()
    ]
    narrowed_entries = brute_force.compute_audience_entries(narrowed, stored[1])
    expected = [
        (audience_id, len(members), len(narrowed_entries[audience_id]))
        for audience_id, members in entries.items()
    ]
    assert_rows(membership.audience_reach(spark, data_dir), expected)
    assert_rows(
        sketches.audience_reach_approx(spark, data_dir), [row[:2] for row in expected]
    )


def test_monthly_uniques_evaluate_each_month_independently(spark, data_dir, stored):
    audiences, hits = stored
    expected = []
    for month in (f"20190{month_number}01" for month_number in range(2, 8)):
        month_hits = [
            hit for hit in hits if hit["hit_ts"] and f"{hit['hit_ts']:%Y%m}01" == month
        ]
        entries = brute_force.compute_audience_entries(audiences, month_hits)
        expected += [
            (audience_id, month, len(members))
            for audience_id, members in entries.items()
            if members
        ]
    assert_rows(membership.audience_monthly_uniques(spark, data_dir), expected)


def test_group_reach_counts_shared_profiles_once(spark, data_dir, stored):
    entries = brute_force.compute_audience_entries(*stored)
    groups = defaultdict(list)
    for row in taxonomy.audience_taxonomy(spark, data_dir).collect():
        groups[tuple(row[name] for name in membership.REACH_GROUP_COLUMNS)].append(
            entries[row.audience_id]
        )
    expected = [
        (
            *key,
            len(member_sets),
            sum(map(len, member_sets)),
            len(set().union(*member_sets)),
        )
        for key, member_sets in groups.items()
    ]
    assert_rows(membership.audience_taxonomy_reach(spark, data_dir), expected)


def test_approx_uniques_are_within_tolerance_for_each_period(spark, data_dir, stored):
    distinct_hits = {
        (hit["behavior_id"], period, hit["profile_id"])
        for hit in stored[1]
        if None not in hit.values()
        for period in (f"{hit['hit_ts']:%Y-%m}", "all")
    }
    exact_counts = Counter(key[:2] for key in distinct_hits)
    rows = sketches.behavior_uniques_approx(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    assert {row[:2]: row[2] for row in rows} == pytest.approx(
        dict(exact_counts), rel=0.05
    )


def test_jobs_publish_members_reach_and_narrowed_rules(spark, tiny_dir, tmp_path):
    audiences_path = f"{tiny_dir}/audiences.parquet"
    hits_path = f"{tiny_dir}/behavior_hits.parquet"
    members_dir, reach_dir, summaries_dir, estimates_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    membership.run_audience_members(
        spark, audiences=audiences_path, hits=hits_path, output=members_dir
    )
    membership.run_audience_reach(
        spark, audiences=audiences_path, hits=hits_path, output=reach_dir, behavior=77
    )
    sketches.run_behavior_summaries(spark, hits=hits_path, output=summaries_dir)
    sketches.run_audience_reach_approx(
        spark, audiences=audiences_path, summaries=summaries_dir, output=estimates_dir
    )

    reach = read_current_table(spark, reach_dir, "reach").collect()
    assert (
        sum(row.reach for row in reach)
        == read_current_table(spark, members_dir, "members").count()
        > 0
    )
    assert {row.narrowed_reach for row in reach} == {0}
    assert_rows(
        read_current_table(spark, estimates_dir, "reach"), [row[:2] for row in reach]
    )
    published_rule = (
        spark.read.json(get_current_path(spark, reach_dir, "narrowed_rules"))
        .dropna()
        .first()
    )
    assert json.loads(published_rule.rule_json)["component"][-1] == {
        "operator": "AND",
        "complexAudienceBehavior": {"behavior": {"id": "77"}, "purchased": True},
    }
