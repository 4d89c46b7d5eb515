"""Test source mixing against hand-computed targets and a sort-based sampling reference."""

import random
from collections import Counter, defaultdict

import pytest

from tallyard.llm import mixing
from tallyard.llm.mixing import assign_round_robin_weights, plan_mix
from tallyard.llm.reports import source_mix
from tests.llm.support import documents
from tests.support import assert_rows, make_df, read_stored_rows


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = [None, "😀", "￿", "b", "a10", "a2", "B", "", "b"]
    docs = documents(spark, [(i, "", source) for i, source in enumerate(sources)])
    sorted_sources = ["", "B", "a10", "a2", "b", "￿", "😀", None]
    assert_rows(
        assign_round_robin_weights(docs, [5, 2, 1]),
        zip(sorted_sources, [5.0, 2.0, 1.0] * 3),
    )


def test_edge_case_mixes_are_nested_and_match_sort_based_sampling(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 6)
    rng = random.Random(0)
    doc_sizes = [
        size
        for first_size in rng.choices(range(21), k=300)
        for size in (first_size, 20 - first_size)
    ]
    rows = [(i, "w\t" * size, "large") for i, size in enumerate(doc_sizes)]
    rows += [(600 + i, " a\xa0b c\r\n" * 5, None) for i in range(80)]
    rows += [(700, "w " * 40, "small")] * 2 + [
        (None, "w " * 20, "small"),
        (701, None, "small"),
    ]
    rows += [
        (702, "", "blank"),
        (703, "w " * 3000, "unweighted"),
        (704, "w " * 100, "negative"),
    ]
    weights = [
        ("large", 1),
        (None, 1),
        ("small", 2),
        ("small", 5),
        ("blank", 9),
        ("negative", -1),
    ]
    docs = documents(spark, rows)
    mix = plan_mix(
        docs, make_df(spark, "source string, weight int", weights), budgets=[0.2, 1.0]
    )

    # Of the 10,000 words, the small source is capped at 300 and the null source at 2,400.
    targets = {
        0.2: {6000: 850, 800: 850, 100: 300},
        1.0: {6000: 7300, 800: 2400, 100: 300},
    }
    sampling_order = mix.sized.orderBy("lot").select("doc_id").collect()
    copies = {}
    for budget, target_by_source_size in targets.items():
        amounts = mix.amounts(budget).collect()
        assert len(amounts) == len(rows)
        rows_by_id, cumulative_sizes = {row.doc_id: row for row in amounts}, Counter()
        for row in (
            rows_by_id[doc_id]
            for (doc_id,) in sampling_order
            if rows_by_id[doc_id].size
        ):
            target = (
                0
                if row.doc_id in (703, 704)
                else target_by_source_size[row.source_size]
            )
            epochs, remainder = divmod(target, row.source_size)
            has_extra_copy = (
                cumulative_sizes[row.source_size] + row.size / 2 <= remainder
            )
            assert (row.target, row.taken) == pytest.approx(
                (target, (epochs + has_extra_copy) * row.size)
            )
            cumulative_sizes[row.source_size] += row.size
        copies[budget] = Counter(
            row.doc_id for row in amounts for _ in range(row.copies)
        )
    assert copies[0.2] < copies[1.0]

    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == copies[1.0]
    with pytest.raises(ValueError, match="budgets"):
        mix.documents(0.5)


def test_each_source_is_within_half_a_document_of_target(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in read_stored_rows(data_dir, "documents")}
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, data_dir).collect():
        assert (
            row.size
            == len(docs_by_id[row.doc_id]["text"].encode().split())
            >= row.taken / 3
        )
        rows_by_source[docs_by_id.pop(row.doc_id)["source"]].append(row)
    assert not docs_by_id
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        deviation = abs(sum(row.taken for row in rows) - rows[0].target)
        assert deviation <= max(row.size for row in rows) / 2 + 0.5
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        sum(row.source_size for row in first_rows)
    )
