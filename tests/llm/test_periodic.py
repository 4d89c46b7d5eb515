"""Test periodic run detection against a brute-force scan of every possible period."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallyard.llm import periodic
from tallyard.llm.periodic import (
    RepetitionRule,
    collapse_runs,
    find_runs,
    find_minimizers,
    scan_texts,
)
from tallyard.llm.reports import summarize_periodic_runs
from tests.llm.support import (
    find_periodic_runs,
    documents,
    remove_repeated_words,
    generate_text,
    summarize_runs,
)
from tests.support import assert_rows, get_query_plan


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate a word list with nested repeats that end at or near a period boundary."""
    if depth == 0:
        return rng.choices("abc"[: rng.randint(2, 3)], k=rng.randint(1, 9))
    unit = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    length = rng.choice([1, 3, 4, 4, 5]) * len(unit) + rng.randint(-1, 2)
    return (unit * 7)[:length] + generate_nested_repeats(rng, 0)


def make_self_similar_texts() -> list[list[str]]:
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(4096)]
    previous, current = ["b"], ["a"]
    while len(current) < 1500:
        previous, current = current, current * 3 + previous
    return [thue_morse, thue_morse[:1024] * 4, current]


@pytest.mark.parametrize(
    "rule", [RepetitionRule(), RepetitionRule(3, 3), RepetitionRule(40, 5)]
)
def test_runs_match_brute_force_across_period_lengths(rule):
    rng = random.Random(0)
    texts = [
        generate_nested_repeats(rng, i % 4) for i in range(160)
    ] + make_self_similar_texts()
    for period in [*range(1, 36), 63, 64, 65, 127, 128, 255, 256, 511]:
        unit = [str(i) for i in range(period)]
        texts += [unit * rule.min_repeats, (unit * rule.min_repeats)[1:]]
    for words, actual in zip(
        texts, scan_texts(pa.array(map(" ".join, texts)), rule).to_pylist()
    ):
        expected_runs = find_periodic_runs(words, rule.min_words, rule.min_repeats)
        assert [
            (run["start"], run["length"], run["period"]) for run in actual["runs"]
        ] == expected_runs
        assert actual["collapsed"] == " ".join(
            remove_repeated_words(words, expected_runs)
        )


def test_minimizers_are_leftmost_minimum_of_each_window():
    hashes = np.random.default_rng(0).integers(0, 20, 500).astype(np.uint64) << 40
    expected = {i + hashes[i : i + 16].argmin() for i in range(len(hashes) - 15)}
    assert find_minimizers(hashes, 16).tolist() == sorted(expected)


def test_long_periods_are_compared_only_around_seeds(monkeypatch):
    comparison_counts = []
    original_around_seeds = periodic._around_seeds

    def around_seeds_spy(*args):
        positions, periods = original_around_seeds(*args)
        comparison_counts.append(len(positions))
        return positions, periods

    monkeypatch.setattr(periodic, "_around_seeds", around_seeds_spy)
    (actual,) = scan_texts(
        pa.array([f"0 {generate_text(1, 50_000)} " * 4 + "ha " * 200_000])
    ).to_pylist()
    runs = [(run["start"], run["length"], run["period"]) for run in actual["runs"]]
    assert runs == [(0, 200_004, 50_001), (200_004, 200_000, 1)]
    assert 150_003 <= sum(comparison_counts) < actual["n_words"]


def test_spans_and_collapsed_texts_preserve_whitespace(spark):
    repetitive_text = "É😀  go\non\tgo on go on go on go  end "
    docs = documents(
        spark, [(1, repetitive_text), (2, " left\r\nalone  "), (None, None)]
    )
    collapsed = ["É😀  go\non  end ", " left\r\nalone  ", ""]
    actual = [
        (*row[:2], list(map(tuple, row[2])), row[3])
        for row in find_runs(docs).collect()
    ]
    assert_rows(
        actual, zip([1, 2, None], [11, 2, 0], [[(1, 9, 2, 4, 30)], [], []], collapsed)
    )
    assert collapse_runs(docs).columns == docs.columns
    assert_rows(collapse_runs(docs).select("text"), zip(collapsed))


def test_summary_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\x0b\x0c"),
        (4, "a " * 5),
        (5, "a a a A a a a a\0 a a a"),
        (6, "x y z " * 4 + "b " * 12 + "c d " * 6),
        *[(7, "a\x0ba\x0ca\ra\na\ta a\x1ca\x85a  end\nof\r\nit")] * 2,
        (None, generate_text(2, 3000) + f" {generate_text(3, 700)}" * 5),
    ]
    summary = summarize_periodic_runs(documents(spark, rows))
    assert_rows(summary, [summarize_runs(doc_id, split(text)) for doc_id, text in rows])
    assert get_query_plan(summary).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(summary)


def test_empty_input_and_invalid_min_repeats(spark):
    assert_rows(summarize_periodic_runs(documents(spark, [])), [])
    assert scan_texts(pa.array([""])).to_pylist() == [
        {"n_words": 0, "runs": [], "collapsed": ""}
    ]
    with pytest.raises(ValueError, match="three repeats"):
        RepetitionRule(min_repeats=2)
