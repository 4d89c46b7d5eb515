"""Tests for the toxicity and quality models, covering held-out labels and feature interactions."""

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length

from tallyard.llm import quality, reports, toxicity
from tallyard.llm.arrays import HashSet
from tallyard.llm.quality import fit_quality_model, fit_quality, extract_features
from tallyard.llm.toxicity import TermRows, ToxicityModel, drop_toxic, fit_toxicity
from tallyard.llm.training import draw_labelled_sample, sigmoid
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows, make_df, read_stored_rows


def labels(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id bigint, label int", rows))


def scores(spark, model, texts: list[str | None]) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_sample_is_capped_per_label_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [*[(i, "text") for i in range(50)], (0, "text"), (None, "text")]
    )
    label_rows = [
        *[(i, 0) for i in range(42)],
        (0, 1),
        (1, 1),
        (42, None),
        (43, 2),
        (None, 1),
        (99, 1),
    ]
    sample = draw_labelled_sample(
        docs, labels(spark, label_rows), length("text"), max_rows=20
    )
    assert (sample.negatives, sample.positives) == (10, 2)
    assert sample.shift == pytest.approx(math.log(10 / 40))
    assert_rows(sample.rows.filter("label = 1"), [(0, 1, 4), (1, 1, 4)])


def test_toxicity_score_sums_linear_and_pairwise_terms(spark):
    text = "one two two three elephants"
    terms, values, _ = TermRows.of(pa.array([text]))
    values, rng = values[np.argsort(terms)].astype(float), np.random.default_rng(0)
    weights = rng.normal(0, 0.2, len(terms))
    vectors = rng.normal(0, 0.2, (3, len(terms)))
    pairs = combinations(range(len(terms)), 2)
    interactions = sum(
        vectors[:, i] @ vectors[:, j] * values[i] * values[j] for i, j in pairs
    )
    model = ToxicityModel(HashSet(terms), np.array(-1.0), weights, vectors)
    expected = sigmoid(np.array([-1 + weights @ values + interactions, -1, -1, -1]))
    assert scores(spark, model, [text, None, "", "unknown"]) == pytest.approx(expected)


def test_out_of_vocabulary_terms_use_shared_hash_buckets(spark):
    text = generate_text(3, 12)
    num_buckets = 7
    rng = np.random.default_rng(1)
    terms, values, _ = TermRows.of(pa.array([text]))
    vocabulary = sorted(terms[:5].tolist())
    indices = [
        vocabulary.index(term) if term in vocabulary else 5 + term % num_buckets
        for term in terms.tolist()
    ]
    weights, *vectors = rng.normal(0, 0.05, (4, 5 + num_buckets))
    model = ToxicityModel(HashSet(terms[:5]), np.array(0.5), weights, np.array(vectors))

    entries = list(zip(indices, values.tolist()))
    log_odds = 0.5 + sum(weights[index] * value for index, value in entries)
    for (i, a), (j, b) in combinations(entries, 2):
        log_odds += a * b * sum(factor[i] * factor[j] for factor in vectors)
    assert scores(spark, model, [text]) == pytest.approx(
        [1 / (1 + math.exp(-log_odds))]
    )


def test_bytes_collected_to_driver_do_not_grow_with_training_text_length(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "SHARD_TERMS", 50_000)
    df_class, collected = type(spark.range(0)), []
    to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: collected.append(to_arrow(df)) or collected[-1]
    )

    def measure_max_collected_bytes(num_words: int) -> int:
        # The slur is made up for the test.
        texts = [
            generate_text(i, num_words) + " grubbler" * (i % 4 == 0) * 3
            for i in range(102)
        ]
        labels_df = labels(spark, [(i, int(i % 4 == 0)) for i in range(100)])
        collected.clear()
        docs = documents(spark, enumerate(texts))
        model = fit_toxicity(docs, labels_df, shared_places=4096, steps=60, mixings=2)
        toxic, clean = scores(spark, model, texts[100:])
        assert clean < toxic
        return max(table.nbytes for table in collected)

    assert measure_max_collected_bytes(2000) < 1.05 * measure_max_collected_bytes(200)


@pytest.mark.parametrize("shard_terms", [toxicity.SHARD_TERMS, 7000])
def test_toxicity_learns_interactions_of_individually_uninformative_words(
    spark, monkeypatch, shard_terms
):
    monkeypatch.setattr(toxicity, "SHARD_TERMS", shard_terms)
    # Made-up words: each slur is toxic only when it co-occurs with its target group.
    slurs = ["grubbler", "snarv"]
    groups = ["velmorans", "tirranese"]
    fillers = generate_text(0, 40).split()
    rng = random.Random(1)
    cases = [(i % 2, i // 2 % 2) for i in range(1000)]
    texts = [
        " ".join(
            [
                *rng.sample(fillers, 5),
                slurs[slur],
                *rng.sample(fillers, 5),
                groups[group],
            ]
        )
        for slur, group in cases
    ]
    docs = documents(spark, [*enumerate(texts), (1000, None), (1001, "")])
    label_rows = [
        (i, int(slur == group)) for i, (slur, group) in enumerate(cases[:800])
    ]
    model = fit_toxicity(docs, labels(spark, [*label_rows, (1000, 0), (1001, 0)]))

    clean_df = drop_toxic(docs.filter("doc_id BETWEEN 800 AND 999"), model, 0.5)
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id"),
        [(i,) for i in range(800, 1000) if len(set(cases[i])) == 2],
    )


def test_toxicity_learns_interactions_of_out_of_vocabulary_words(spark):
    # Made-up words: each slur is toxic only with its target group, and is rarer than any filler.
    slurs = ["grubbler", "snarv"]
    groups = ["velmorans", "tirranese"]
    rng = random.Random(1)
    fillers = generate_text(0, 150).split()
    cases = [(i % 2, i // 2 % 2) for i in range(1000)]
    texts = [
        " ".join([*rng.sample(fillers, 120), slurs[a], groups[b]]) for a, b in cases
    ]
    y_true = [slur == group for slur, group in cases]
    labels_df = labels(spark, enumerate(map(int, y_true[:800])))
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)

    assert not np.isin(
        TermRows.of(pa.array(slurs + groups)).terms, model.vocabulary.hashes
    ).any()
    assert [score >= 0.5 for score in scores(spark, model, texts[800:])] == y_true[800:]


def test_detects_toxic_suffix_in_very_long_text(spark):
    # The slur is made up for the test.
    texts = [generate_text(i, 30) + " grubbler" * (i % 4 == 0) for i in range(200)]
    labels_df = labels(spark, [(i, int(i % 4 == 0)) for i in range(200)])
    model = fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    long_text = generate_text(500, 100_000)
    clean, toxic, inflected = scores(
        spark, model, [long_text, long_text + " grubbler" * 30, "GRUBBLERS!"]
    )
    assert clean < 0.3 < min(toxic, inflected)


def test_extracts_features_from_short_text():
    features = extract_features(pa.array(["", "Go go, 42 stones!\n\n#1\n#1", "1"]))
    assert {name: values[1] for name, values in features.items()} == pytest.approx(
        {
            "upper_case": 1 / 25,
            "digits": 4 / 25,
            "blanks": 7 / 25,
            "punctuation": 1 / 25,
            "exclamations": 1 / 25,
            "symbols": 2 / 25,
            "words": 6,
            "word_length": 14 / 6,
            "short_words": 5 / 6,
            "echoed_words": 2 / 6,
            "repeated_words": 2 / 6,
            "word_concentration": 4 / 30,
            "repeated_pairs": 0,
            "repeated_phrases": 0,
            "line_length": 7,
            "sentence_lines": 1 / 3,
            "repeated_lines": 1 / 3,
        }
    )
    assert (
        features["echoed_words"][2] == 0 and np.isfinite(list(features.values())).all()
    )


def find_best_tree(
    trees: list[list[np.ndarray]], histogram: np.ndarray
) -> tuple[list, np.ndarray]:
    """Return the highest-gain tree's leaves and lookup table. Each tree is a list of leaf masks."""

    def leaf_value(leaf: np.ndarray) -> float:
        return histogram[0][leaf].sum() / (
            histogram[1][leaf].sum() + quality.LEAF_DAMPING
        )

    best = max(
        trees,
        key=lambda leaves: sum(
            leaf_value(leaf) * histogram[0][leaf].sum() for leaf in leaves
        ),
    )
    return best, sum(leaf_value(leaf) * leaf for leaf in best)


@pytest.mark.parametrize("seed", range(5))
def test_shallow_trees_match_exhaustive_split_search(seed):
    rng, (rows, columns) = np.random.default_rng(seed), np.indices((6, 6))
    histogram = np.stack([rng.normal(size=(6, 6)), rng.random((6, 6))])

    def list_splits(
        mask: np.ndarray | bool, bins: np.ndarray
    ) -> list[list[np.ndarray]]:
        return [
            [mask & (bins <= threshold), mask & (bins > threshold)]
            for threshold in range(bins.max() + 1)
        ]

    def split_children(
        children: list[np.ndarray], bins: np.ndarray
    ) -> list[list[np.ndarray]]:
        return [
            left + right
            for left in list_splits(children[0], bins)
            for right in list_splits(children[1], bins)
        ]

    axis_orders = (rows, columns), (columns, rows)
    trees = [
        tree
        for a, b in axis_orders
        for root_split in list_splits(True, a)
        for tree in split_children(root_split, b)
    ]
    assert quality._fit_pair_tree(histogram)[1] == pytest.approx(
        find_best_tree(trees, histogram)[1]
    )

    flat_histogram = histogram.reshape(2, -1)
    bins = np.arange(36)
    trees = split_children(
        find_best_tree(list_splits(True, bins), flat_histogram)[0], bins
    )
    assert quality._fit_feature_tree(flat_histogram)[1] == pytest.approx(
        find_best_tree(trees, flat_histogram)[1]
    )


def test_quality_score_sums_one_entry_per_lookup_table(spark):
    texts = [f"{generate_text(i, 5 + i)} {'buy 1! ' * (i % 7)}" for i in range(300)]
    features = extract_features(pa.array(texts))
    y_true = np.arange(300) % 7 // 4
    model = fit_quality_model(features, y_true, pairs=3, cycles=3, rate=0.05)
    expected = []
    for row in range(0, 300, 15):
        log_odds = model.intercept
        for names, table in model.tables.items():
            bins = [
                sum(edge < features[name][row] for edge in model.cuts[name])
                for name in names
            ]
            log_odds += table[
                tuple(bin_index * len(table) // quality.BINS for bin_index in bins)
            ]
        expected.append(1 / (1 + math.exp(-log_odds)))
    assert scores(spark, model, texts[::15]) == pytest.approx(expected)


def test_pairwise_terms_learn_xor_but_additive_model_does_not():
    values = np.random.default_rng(0).random((4, 3000))
    y_true = ((values[1] > 0.5) != (values[3] > 0.5)).astype(int)
    training, held_out = (
        dict(zip("abcd", part)) for part in np.split(values, [2000], axis=1)
    )
    additive_model, pairwise_model = (
        fit_quality_model(training, y_true[:2000], pairs=pairs, cycles=50, rate=0.1)
        for pairs in (0, 1)
    )
    assert list(pairwise_model.tables)[-1] == ("b", "d")
    assert ((additive_model.log_odds(held_out) > 0) == y_true[2000:]).mean() < 0.6
    assert ((pairwise_model.log_odds(held_out) > 0) == y_true[2000:]).mean() > 0.95


def test_quality_model_handles_edge_case_rows(spark):
    texts = [
        generate_text(i, 20 + i) if i % 2 else f"buy{i} " * (20 + i) for i in range(60)
    ]
    rows = [*enumerate(texts), (60, None), (62, ""), (None, "no id"), (1, texts[1])]
    model = fit_quality(
        documents(spark, rows), labels(spark, [(i, i % 2) for i in range(63)])
    )
    test_texts = [
        generate_text(99, 100_000),
        generate_text(98, 50) + " buy1" * 100_000,
        None,
        "",
    ]
    good, junk, missing, empty = scores(spark, model, test_texts)
    assert junk < 0.5 < good and 0 <= missing == empty <= 1


@pytest.mark.parametrize("fit, score", [(fit_toxicity, 0.0), (fit_quality, 0.5)])
def test_empty_training_data_yields_constant_score(spark, fit, score):
    model = fit(documents(spark, []), labels(spark, []))
    assert scores(spark, model, ["some text", None]) == [score, score]
    assert scores(spark, model, []) == []


@pytest.mark.parametrize(
    "report, task",
    [
        (reports.toxicity_scores, reports.TOXICITY_TASK),
        (reports.quality_scores, reports.QUALITY_TASK),
    ],
)
def test_predicts_held_out_labels(spark, data_root, report, task):
    input_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row[task.label] for row in read_stored_rows(input_dir, "labels")
    }
    rows = report(spark, input_dir).collect()
    assert len(rows) == len(read_stored_rows(input_dir, "documents"))
    for row in rows:
        assert row.held_out == (
            zlib.crc32(b"%d" % row.doc_id) % task.folds == task.held_out_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= task.threshold)

    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    assert (
        not held_out.keys()
        & dict(task.training_labels(spark, input_dir).collect()).keys()
    )
    for label in (0, 1):
        is_correct = [
            predicted == label
            for doc_id, predicted in held_out.items()
            if true_labels[doc_id] == label
        ]
        assert np.mean(is_correct) > 0.9
    assert (
        np.mean(
            [predicted == true_labels[doc_id] for doc_id, predicted in held_out.items()]
        )
        > 0.98
    )
