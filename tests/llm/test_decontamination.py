"""Tests for decontamination, using exact and edited benchmark items inserted in synthetic text."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from tallyard.llm import decontamination
from tallyard.llm.decontamination import (
    drop_contaminated,
    find_contaminated_passages,
    quantize_window_size,
)
from tallyard.llm.reports import benchmark_contamination
from tallyard.llm.tables import SCHEMAS
from tests.llm.support import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows, make_df, read_stored_rows


def benchmark(spark, items):
    return with_conflicting_columns(make_df(spark, SCHEMAS["benchmark"], items))


def similarity(item: str, passage: str, all_items: list[str]) -> float:
    item_bigrams, passage_bigrams = (
        Counter(pairwise(tokenize(text))) for text in (item, passage)
    )
    doc_freq = Counter(
        bigram for text in all_items for bigram in set(pairwise(tokenize(text)))
    )

    def sum_tf_idf(counts: Counter) -> float:
        frequencies = {
            bigram: doc_freq[bigram] if bigram in item_bigrams else 1
            for bigram in counts
        }
        return sum(
            n * math.log1p(len(all_items) / frequencies[bigram])
            for bigram, n in counts.items()
        )

    return sum_tf_idf(item_bigrams & passage_bigrams) / sum_tf_idf(
        item_bigrams | passage_bigrams
    )


def test_window_sizes_are_odd_and_close_to_item_length():
    for length in range(8, 3000):
        assert (
            quantize_window_size(length) % 2 == 1
            and 0.8 * length < quantize_window_size(length) <= length
        )


def test_locates_exact_matches_in_edge_case_rows_across_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHINGLES_PER_PASS", 300)
    items = dict(
        enumerate(
            generate_text(seed, num_words)
            for seed, num_words in enumerate([2, 14, 59, 400, 400])
        )
    )
    long_text, (head, tail) = generate_text(10, 100_000), (
        items[2].split()[:30],
        items[2].split()[30:],
    )
    rows = [
        (1, f"É😀 {items[1].upper()}. Then again: {items[1]}"),
        (2, f"{long_text} {items[3]}"),
        *[(3, items[0]), (3, items[0]), (None, items[4]), (4, items[2])],
        *[
            (5, " ".join(head)),
            (6, " ".join(tail)),
            (7, None),
            (8, ""),
            (None, long_text),
        ],
    ]
    benchmark_rows = [
        *items.items(),
        (0, items[0]),
        (None, items[2]),
        (7, None),
        (8, ""),
        (9, head[0]),
    ]
    docs = documents(spark, rows).coalesce(1)
    passages = find_contaminated_passages(docs, benchmark(spark, benchmark_rows))

    locations = [
        (1, 1, 3),
        (1, 1, len(items[1]) + 17),
        (2, 3, len(long_text) + 1),
        (3, 0, 0),
        (3, 0, 0),
    ]
    locations += [(None, 4, 0), (4, 2, 0)]
    expected = [
        (doc_id, item_id, start, start + len(items[item_id]), 1.0)
        for doc_id, item_id, start in locations
    ]
    assert_rows(passages.drop("row_key"), [*expected, (4, None, 0, len(items[2]), 1.0)])
    clean_df = drop_contaminated(docs, passages)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "text"), rows[-5:])


def test_finds_edited_items_with_exact_similarity_and_ignores_boilerplate(spark):
    instructions = generate_text(999, 40)
    items = [generate_text(seed, 20 + seed % 40) for seed in range(100)]
    items += [f"{instructions} {generate_text(seed, 12)}" for seed in range(100, 150)]
    texts = [
        f"{generate_text(200 + i, 30)} {replace_words(items[i], 9)} {generate_text(400 + i, 30)}"
        for i in range(100)
    ]
    texts += [f"{instructions} {generate_text(998, 12)}", items[100]]
    docs = documents(spark, enumerate(texts))
    matches = find_contaminated_passages(
        docs, benchmark(spark, list(enumerate(items)))
    ).collect()

    for row in matches:
        passage = texts[row.doc_id][row.start : row.end]
        assert row.similarity == pytest.approx(
            similarity(items[row.item_id], passage, items)
        )
    pairs = {(row.doc_id, row.item_id) for row in matches}
    assert {(101, 100)} < pairs <= {(101, 100), *zip(range(100), range(100))}
    assert len(matches) == len(pairs) > 90


def test_recall_on_edited_items_exceeds_90_percent_of_exhaustive_window_search(spark):
    rng = random.Random(0)
    items = [generate_text(seed, 14 + seed % 46) for seed in range(100)]
    cases = [
        (item_id, num_edits) for item_id in range(100) for num_edits in range(1, 9)
    ]
    texts, max_jaccard = [], []
    for item_id, num_edits in cases:
        item_bigrams = set(pairwise(tokenize(items[item_id])))
        edited = replace_words(
            items[item_id], *rng.sample(range(len(item_bigrams) + 1), num_edits)
        )
        texts.append(
            f"{generate_text(1000 + len(texts), 20)} {edited} {generate_text(2000 + len(texts), 20)}"
        )
        doc_bigrams = list(pairwise(tokenize(texts[-1])))
        windows = [
            set(doc_bigrams[start : start + len(item_bigrams)]) for start in range(41)
        ]
        max_jaccard.append(
            max(
                len(item_bigrams & window) / len(item_bigrams | window)
                for window in windows
            )
        )
    passages = find_contaminated_passages(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    matches = {(row.doc_id, row.item_id) for row in passages.collect()}

    def get_true_matches(upper_bound: float) -> set[tuple[int, int]]:
        return {
            (doc_id, cases[doc_id][0])
            for doc_id in range(len(texts))
            if 0.6 <= max_jaccard[doc_id] < upper_bound
        }

    assert matches <= get_true_matches(1) and len(get_true_matches(0.7)) > 100
    assert len(matches) >= 0.93 * len(get_true_matches(1))
    assert len(matches & get_true_matches(0.7)) >= 0.8 * len(get_true_matches(0.7))


def test_scans_corpus_once_for_ten_thousand_items(spark, monkeypatch):
    items = [generate_text(seed, 14 + seed % 46) for seed in range(10_000)]
    original_scan = decontamination._scan
    scan_calls = []
    monkeypatch.setattr(
        decontamination,
        "_scan",
        lambda *args: scan_calls.append(1) or original_scan(*args),
    )
    docs = documents(spark, [(i, f"so {items[i]} then") for i in range(0, 10_000, 500)])
    passages = find_contaminated_passages(
        docs.coalesce(1), benchmark(spark, enumerate(items))
    )
    assert_rows(
        passages.select("doc_id", "item_id"), [(i, i) for i in range(0, 10_000, 500)]
    )
    assert len(scan_calls) == 1


def test_keeps_first_overlapping_passage_on_tie(spark):
    phrase = generate_text(0, 10)
    item = f"{phrase} {phrase}"
    docs = documents(spark, [(1, f"{phrase} {phrase} {phrase}")])
    passages = find_contaminated_passages(docs, benchmark(spark, [(7, item)]))
    assert_rows(passages.drop("row_key"), [(1, 7, 0, len(item), 1.0)])


def test_empty_benchmark_keeps_all_rows(spark):
    docs = documents(spark, [(1, "some text")])
    assert (
        drop_contaminated(
            docs, find_contaminated_passages(docs, benchmark(spark, []))
        ).count()
        == 1
    )


def test_report_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    def normalize_and_pad(row: dict) -> str:
        return f" {' '.join(tokenize(row['text']))} "

    items = {
        row["item_id"]: normalize_and_pad(row)
        for row in read_stored_rows(data_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_and_pad(row)
        for row in read_stored_rows(data_dir, "documents")
    }
    matches = {
        doc_id: [
            str(item_id) for item_id in sorted(items) if items[item_id] in texts[doc_id]
        ]
        for doc_id in texts
    }
    expected = [
        (doc_id, bool(item_ids), float(bool(item_ids)), ",".join(item_ids))
        for doc_id, item_ids in matches.items()
    ]
    assert any(matches.values())
    assert_rows(benchmark_contamination(spark, data_dir), expected)
