"""Test fill-in-the-middle (FIM) against a list-slicing reference, including round trips."""

import random
import re
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyard.llm.infilling import FimConfig, FimSentinels, fill_in_middle, restored
from tallyard.llm.reports import infilled_documents
from tallyard.llm.skip_list import STRIDE, SkipList
from tests.llm.support import documents, generate_text, sha256
from tests.support import assert_matches_sql, assert_rows


def expected_infilling(doc_id: int | None, text: str, config: FimConfig) -> tuple:
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    sentinels = astuple(config.markers)
    digest = sha256(f"{config.seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(tokens), "plain", None, None, text
    start, end = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    parts = [
        "".join(part) for part in (tokens[:start], tokens[end:], tokens[start:end])
    ]
    segments = dict(zip("psm", map(str.__add__, sentinels, parts)))
    form = "spm" if draws[3] % 100 < config.suffix_first_percent else "psm"
    return (
        doc_id,
        len(tokens),
        form,
        len(parts[0]),
        len(parts[2]),
        "".join(map(segments.get, form)),
    )


@pytest.mark.parametrize("nodes", [0, 1, STRIDE, STRIDE + 1, STRIDE**3, 1000])
def test_skip_list_search_finds_every_rank_for_both_measures(nodes):
    widths = np.random.default_rng(nodes).integers(1, 9, (2, nodes))
    prefix_sums = np.pad(widths.cumsum(axis=1), [(0, 0), (1, 0)])
    skip_list = SkipList(widths)
    assert skip_list.lanes[-1].shape[1] <= STRIDE
    for measure in (0, 1):
        targets = np.arange(prefix_sums[measure, -1] + 2)
        indices = np.searchsorted(prefix_sums[measure], targets, side="right") - 1
        assert (skip_list.descend(measure, targets) == prefix_sums[:, indices]).all()


@pytest.mark.parametrize(
    "infilling",
    [FimConfig(), FimConfig(7, 50, 50, FimSentinels("<|pre|>", "<|suf|>", "«é»"))],
)
def test_edge_cases_match_reference_and_round_trip(spark, infilling):
    rng = random.Random(0)
    fragments = [*"aZ <>PSM\n\0@[`{éß😀", "word", "é"]
    texts = ["".join(rng.choices(fragments, k=i % 40)) for i in range(600)]
    texts += [
        None,
        "a<M>b",
        "«é»",
        "x" * 400_000,
        *["😀 " + generate_text(0, 100_000)] * 3,
    ]
    rows = [
        *enumerate(texts, -300),
        (None, "no id at all"),
        *[(9999, "a repeated row")] * 2,
    ]
    result = fill_in_middle(documents(spark, rows), infilling)
    restored_text = restored(col("text"), col("form"), infilling.markers)
    expected = [
        (*expected_infilling(doc_id, text or "", infilling), text or "")
        for doc_id, text in rows
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected)
    assert_rows(result.withColumn("restored", restored_text), expected)


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>", "<M>"), ("|p|", "<S>", "<M>"), ("", "s", "m")]
)
def test_rejects_ambiguous_sentinels(markers):
    with pytest.raises(ValueError, match="overlap"):
        FimSentinels(*markers)


def test_empty_table(spark):
    assert_rows(fill_in_middle(documents(spark, [])), [])


def test_report_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        infilled_documents(spark, data_dir), "infilled_documents", data_dir
    )
