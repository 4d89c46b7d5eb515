"""Quality scoring with a generalized additive model with pairwise interactions (Lou et al., 2013).

A text's log-odds are a sum of table lookups: one table per feature, and one for each of a few
feature pairs. The tables can be inspected directly, so every score is interpretable.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyard.llm.arrays import (
    to_list_array,
    flatten_list_array,
    offsets_to_row_indices,
    find_row_indices,
)
from tallyard.llm.training import draw_labelled_sample, prior_log_odds, sigmoid
from tallyard.llm.words import (
    Words,
    count_hashes_per_text,
    apply_text_kernel,
    hash_spans,
)

# Each feature has up to BINS bins; interaction tables merge every COARSE adjacent bins into one.
BINS, COARSE = 256, 8
# L2 regularization added to a leaf's Hessian, which shrinks updates for leaves with few rows.
LEAF_DAMPING = 1.0

_BYTE_CLASSES = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "blanks": b" \t\n\v\f\r",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        255,
    )
    for byte in range(256)
)


def extract_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute text features that need no vocabulary. Most are ratios between 0 and 1."""
    words = Words.of(texts, ascii_rules=True)
    data = words.data
    text_starts = words.data_bounds[:-1]
    text_lengths = np.diff(words.data_bounds)

    def mean_per_text(
        rows: np.ndarray, values: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / np.maximum(counts, 1)

    def duplicate_ratio(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        rows, _, freqs = count_hashes_per_text(hashes, bounds)
        return mean_per_text(rows, freqs - 1, np.diff(bounds))

    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    byte_ratios = {
        name: np.add.reduceat(byte_classes == class_id, text_starts, dtype=int)
        / text_lengths
        for class_id, name in enumerate(_BYTE_CLASSES)
    }

    word_rows = offsets_to_row_indices(words.bounds)
    word_lengths = words.ends - words.starts
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    unique_word_rows, _, freqs = count_hashes_per_text(words.hashes, words.bounds)

    line_ends = np.flatnonzero(data == ord("\n"))
    line_lengths = np.diff(line_ends, prepend=-1) - 1
    line_ends = line_ends[line_lengths > 0]
    line_lengths = line_lengths[line_lengths > 0]
    line_rows = find_row_indices(words.data_bounds, line_ends)
    line_bounds = np.searchsorted(line_ends, words.data_bounds)
    line_hashes = hash_spans(data, line_ends - line_lengths, line_lengths)
    is_sentence = np.isin(data[line_ends - 1], list(b'.!?"'))

    return byte_ratios | {
        "words": words.counts,
        "word_length": mean_per_text(word_rows, word_lengths, words.counts),
        "short_words": mean_per_text(word_rows, word_lengths <= 3, words.counts),
        "echoed_words": mean_per_text(word_rows[1:], repeats_previous, words.counts),
        "repeated_words": mean_per_text(unique_word_rows, freqs - 1, words.counts),
        "word_concentration": mean_per_text(
            unique_word_rows, freqs * (freqs - 1), words.counts * (words.counts - 1)
        ),
        "repeated_pairs": duplicate_ratio(*words.shingles(2)),
        "repeated_phrases": duplicate_ratio(*words.shingles(5)),
        "line_length": mean_per_text(line_rows, line_lengths, np.diff(line_bounds)),
        "sentence_lines": mean_per_text(line_rows, is_sentence, np.diff(line_bounds)),
        "repeated_lines": duplicate_ratio(line_hashes, line_bounds),
    }


def _cuts(values: np.ndarray) -> np.ndarray:
    """Return approximately equal-frequency bin edges, placed midway between observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    bin_indices = (np.cumsum(counts) - counts) * BINS // max(len(values), 1)
    return ((distinct[1:] + distinct[:-1]) / 2)[np.diff(bin_indices) > 0]


def _fit_stumps(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the highest-gain split along the last axis of a gradient and Hessian histogram.

    Return the gains, a mask of the bins left of the split, and the Newton step of each bin's leaf.
    """
    left = histogram.cumsum(axis=-1)
    gradients, hessians = np.stack([left, left[..., -1:] - left], axis=1)
    steps = gradients / (hessians + LEAF_DAMPING)
    gains = (steps * gradients).sum(axis=0)
    split = gains.argmax(axis=-1, keepdims=True)
    is_left = np.arange(histogram.shape[-1]) <= split
    leaf_values = np.take_along_axis(steps, split[None], axis=-1)
    return gains.max(axis=-1), is_left, np.where(is_left, *leaf_values)


def _fit_feature_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree to one feature and return its gain and lookup table."""
    _, is_left, _ = _fit_stumps(histogram)
    gains, _, steps = _fit_stumps(histogram[:, None] * [is_left, ~is_left])
    return gains.sum(), np.where(is_left, *steps)


def _fit_pair_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one feature of a pair, then on the other in each branch."""

    def split_rows_first(cells: np.ndarray) -> tuple[float, np.ndarray]:
        upper = cells.cumsum(axis=1)
        gains, _, steps = _fit_stumps(np.stack([upper, upper[:, -1:] - upper], axis=1))
        split = gains.sum(axis=0).argmax()
        is_upper = np.arange(cells.shape[1])[:, None] <= split
        return gains[:, split].sum(), np.where(is_upper, *steps[:, split])

    gain, table = split_rows_first(histogram)
    swapped_gain, swapped_table = split_rows_first(histogram.swapaxes(1, 2))
    return (gain, table) if gain >= swapped_gain else (swapped_gain, swapped_table.T)


def _table_shape(term: Sequence[str]) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (BINS // COARSE, BINS // COARSE)


def _cell_indices(term: Sequence[str], bins: dict[str, np.ndarray]) -> np.ndarray:
    """Return each text's index into the flattened table of a feature or feature pair."""
    if len(term) == 1:
        return bins[term[0]]
    return np.ravel_multi_index(
        [bins[name] // COARSE for name in term], _table_shape(term)
    )


@dataclass(frozen=True)
class QualityModel:
    """Bin edges (``cuts``) per feature, and log-odds ``tables`` per feature and feature pair."""

    intercept: float
    cuts: dict[str, np.ndarray]
    tables: dict[tuple[str, ...], np.ndarray]

    def log_odds(self, features: dict[str, np.ndarray]) -> np.ndarray:
        """Bin the features and add the corresponding table entries to the intercept."""
        bins = {
            name: np.searchsorted(cuts, features[name])
            for name, cuts in self.cuts.items()
        }
        contributions = (
            table.ravel()[_cell_indices(term, bins)]
            for term, table in self.tables.items()
        )
        return sum(contributions, self.intercept)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality.

        Long texts are never truncated. Null text is treated as empty and scores like any text
        without words or lines.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(self.log_odds(extract_features(texts))))

        return apply_text_kernel(predict_proba, "double", text)


def fit_quality_model(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    pairs: int,
    cycles: int,
    rate: float,
) -> QualityModel:
    """Fit the main effects, then the ``pairs`` interactions that best explain the residuals.

    Each boosting cycle adds one shallow tree, scaled by the learning ``rate``, to each table in
    round-robin order, so that correlated features share an effect regardless of their order.
    """
    cuts = {name: _cuts(values) for name, values in features.items()}
    bins = {
        name: np.searchsorted(cuts[name], values) for name, values in features.items()
    }
    model = QualityModel(prior_log_odds(labels), cuts, {})
    log_odds = np.full(len(labels), model.intercept)

    def compute_derivatives() -> tuple[np.ndarray, np.ndarray]:
        probabilities = sigmoid(log_odds)
        return labels - probabilities, probabilities * (1 - probabilities)

    def build_histogram(
        term: tuple, cells: np.ndarray, derivatives: Sequence[np.ndarray]
    ) -> np.ndarray:
        sums = [
            np.bincount(cells, values, np.prod(_table_shape(term)))
            for values in derivatives
        ]
        return np.reshape(sums, (2, *_table_shape(term)))

    def boost(terms: Sequence[tuple], fit_tree: Callable) -> None:
        cells_by_term = {term: _cell_indices(term, bins) for term in terms}
        model.tables.update({term: np.zeros(_table_shape(term)) for term in terms})
        for term, cells in cycles * list(cells_by_term.items()):
            delta = (
                rate * fit_tree(build_histogram(term, cells, compute_derivatives()))[1]
            )
            model.tables[term] += delta
            log_odds[:] += delta.ravel()[cells]

    boost([(name,) for name in features], _fit_feature_tree)
    residual_derivatives = compute_derivatives()
    gains = {
        pair: _fit_pair_tree(
            build_histogram(pair, _cell_indices(pair, bins), residual_derivatives)
        )[0]
        for pair in combinations(features, 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs], _fit_pair_tree)
    return model


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    pairs: int = 8,
    cycles: int = 50,
    rate: float = 0.1,
) -> QualityModel:
    """Fit a quality model to ``docs``, using the ``doc_id`` and ``label`` columns of ``labels``.

    Training uses :func:`extract_features` on at most ``max_rows`` untruncated texts, sampled by
    :func:`draw_labelled_sample`. Only ids, texts and labels are read; other columns are ignored.
    Null text is treated as empty. With no labelled texts, as with empty input, all scores are 0.5.
    """

    def build_feature_vectors(texts: pa.Array) -> pa.Array:
        matrix = np.stack(list(extract_features(texts).values()), axis=1)
        return to_list_array(
            np.arange(len(texts) + 1) * matrix.shape[1], matrix.ravel()
        )

    features_col = apply_text_kernel(
        build_feature_vectors, "array<double>", col("text")
    )
    sample = draw_labelled_sample(docs, labels, features_col, max_rows)
    examples = sample.rows.toArrow().sort_by("doc_id")
    names = list(extract_features(pa.array([""])))
    features = dict(
        zip(
            names, flatten_list_array(examples["features"])[0].reshape(-1, len(names)).T
        )
    )
    targets = examples["label"].to_numpy()
    model = fit_quality_model(features, targets, pairs=pairs, cycles=cycles, rate=rate)
    return QualityModel(model.intercept + sample.shift, model.cuts, model.tables)
