import random
import string

import numpy as np
import pytest
from hypothesis import settings as examples
from tallyard.operators import near_duplicates
from tallyard.operators.components import connected_components
from tallyard.sources.tables import load
from tests import brute_force
from tests.support import assert_rows, make_df

# All company names in this module are fictional.
LONG_NAME = (
    "Orlane Joint Venture for Foods, Timber, Engineering, Cement, Freight and Textiles"
)
MASTER_NAMES = [
    "Velmora Steel Ltd",
    "Velmora Steel Ltd",
    "VELMORA STEEL",
    "Steel Velmora Ltd.",
    "Velmóra Steel",
    "Velmora Velmora Steel",
    "Bank",
    "Tirran Bank Group",
    "森谷峰泉 物流",
    "森谷峰 物流",
    "𝒜cme 😀 Labs",
    "???",
    "",
    None,
    " ",
    "A_1 Tools²",
    LONG_NAME,
    LONG_NAME.replace("Timber", "Timbre"),
]
MARKET_NAMES = [
    "Velmora Steel",
    "Velmora Steel",
    "bank",
    "Bank",
    "森谷峰泉",
    "𝒜cme Labs",
    "???",
    "",
    None,
    LONG_NAME + " Inc",
    "a 1 tools",
]


def tables(spark, market_names=MARKET_NAMES, master_names=MASTER_NAMES):
    companies = [
        {"idm_comp": key, "company_name": name} for key, name in enumerate(master_names)
    ]
    market_df = make_df(spark, "market_names", enumerate(market_names))
    return market_df, make_df(spark, "company_master", companies)


def expected_pairs(market_names=MARKET_NAMES, master_names=MASTER_NAMES):
    pairs = [
        (name, key, company, None, *brute_force.compute_name_scores(name, company))
        for name in set(market_names) - {None}
        for key, company in enumerate(master_names)
        if company is not None
    ]
    return [(*pair, sum(pair[4:]) / 4) for pair in pairs if sum(pair[4:]) > 200]


def expected_shortlist(pairs, max_rank):
    def compute_ranks(pair):
        candidates = [other for other in pairs if other[0] == pair[0]]
        return [
            1 + sum(other[i] > pair[i] for other in candidates) for i in range(4, 9)
        ]

    return [
        (*pair, *compute_ranks(pair))
        for pair in pairs
        if min(compute_ranks(pair)) <= max_rank
    ]


def generate_chain_names(template: str, num_digits: int) -> tuple[list[str], list[str]]:
    numbers = random.Random(3).sample(
        range(10 ** (num_digits - 1), 10**num_digits), 240
    )
    names = [template.format(number) for number in numbers]
    return names[:200], names[200:]


def generate_spelling_variants(base_names: list[str], num_variants: int) -> list[str]:
    """Return each base name and its variants, each a few character edits from an earlier name."""
    rng, names = random.Random(5), []
    for base_name in base_names:
        variants = [base_name]
        for _ in range(num_variants):
            chars = list(rng.choice(variants))
            for _ in range(rng.randint(1, 2 + len(base_name) // 10)):
                i = rng.randrange(1, len(chars))
                chars[i : i + rng.randint(0, 1)] = rng.choice(["", "e", "q", "é", "7"])
            variants.append("".join(chars))
        names += variants
    return names


@pytest.mark.parametrize("threshold, comparisons", [(95, 1_000), (80, 1_000), (92, 0)])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, threshold, comparisons):
    monkeypatch.setattr(near_duplicates, "COMPARISONS_PER_MEMBER", comparisons)
    monkeypatch.setattr(near_duplicates, "SLICE_ROWS", 3)
    base_names = [
        "Bolt Labs",
        "Velmora Steel Limited",
        "Tirran Consulting Partners Pty Ltd",
    ]
    companies = (
        MASTER_NAMES
        + generate_spelling_variants(base_names, 30)
        + generate_spelling_variants([LONG_NAME, LONG_NAME * 4], 6)
    )
    companies = dict(enumerate(companies))
    df = make_df(spark, "id bigint, name string", companies.items())
    actual_df = near_duplicates.find_duplicate_groups(df, "id", "name", threshold)
    assert_rows(actual_df, brute_force.duplicate_groups(companies, threshold))


def test_numbered_stores_are_grouped_without_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(2)
    compared_ids = []
    original_compare = near_duplicates._links_beyond_cores
    numbers = ["".join(rng.choices("0123", k=rng.randint(7, 10))) for _ in range(150)]
    stores = [f"Acme Retail Holdings Store {number}" for number in numbers]
    companies = dict(enumerate([*stores, stores[5].replace("Retail", "Retial")]))

    def compare_spy(members, threshold):
        compared_ids.extend(
            row.id for row in members.filter("NOT in_core AND size > 3").collect()
        )
        return original_compare(members, threshold)

    monkeypatch.setattr(near_duplicates, "COMPARISONS_PER_MEMBER", 0)
    monkeypatch.setattr(near_duplicates, "_links_beyond_cores", compare_spy)
    df = make_df(spark, "id bigint, name string", companies.items())
    expected = brute_force.duplicate_groups(companies)
    assert_rows(near_duplicates.find_duplicate_groups(df, "id", "name"), expected)
    assert set(compared_ids) == {150} and 1 < len({row[1] for row in expected}) < 140


def test_connected_components_handle_long_path_star_and_duplicate_edges(
    spark, many_partitions, either_join
):
    edges = [(i, i + 1) for i in range(300)] + [(1_000, 1_001 + i) for i in range(300)]
    edges += [(-5, -6), (-6, -5), (-5, -5)]
    labels = dict(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    )
    groups = brute_force.groups_of({node for edge in edges for node in edge}, edges)
    assert labels.keys() == groups.keys() and len(set(labels.values())) == 3
    assert all(labels[node] in group for node, group in groups.items())
