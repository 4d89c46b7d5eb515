"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a short latent vector, and every pair of terms in a text adds the
dot product of their vectors. This captures interactions that a linear model cannot, such as an
insult and a group name that are harmless separately but toxic together.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): tasks run gradient descent
on shards of the examples, Spark averages the results, and the next round starts from that average.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyard.llm.arrays import (
    HashSet,
    lengths_to_offsets,
    to_list_array,
    mix,
    iter_weighted_slices,
    flatten_list_array,
    concat_ranges,
    offsets_to_row_indices,
    to_struct_array,
)
from tallyard.llm.training import (
    TrainingSample,
    draw_labelled_sample,
    prior_log_odds,
    sigmoid,
)
from tallyard.llm.words import Words, count_hashes_per_text, apply_text_kernel
from tallyard.sources.scratch import materialize, temporary_tables

# Word prefixes of these lengths are also terms, so that inflected forms share parameters.
STEM_PREFIX_BYTES = 4, 6
# G statistic at which a term's association with the label is significant at the 0.1% level.
G_TEST_CRITICAL_VALUE = 10.83
# SGD mini-batch size, and the AdaGrad learning rates for weights and latent vectors.
BATCH_ROWS = 128
WEIGHT_RATE = 0.3
VECTOR_RATE = 0.05
# Approximate number of terms per training shard, and per slice that a task processes at once.
SHARD_TERMS, TERMS_AT_ONCE = 2**21, 2**18
# Parameters are averaged across shards in chunks of this many values.
CHUNK_SIZE = 2**13

_TERMS_SCHEMA = "struct<terms: array<int>, values: array<float>>"


class TermRows(NamedTuple):
    """A sparse document-term matrix in CSR layout, with one row per text."""

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TermRows":
        """Build the matrix by hashing words and stems to 32 bits.

        A term that occurs once in 80 words has value 1. Values decay slowly with text length, so
        that a toxic passage is not diluted in a long text.
        """
        words = Words.of(texts)
        term_hashes = [
            words.hashes,
            *[mix(words.stems(size) + size) for size in STEM_PREFIX_BYTES],
        ]
        rows, terms, counts = count_hashes_per_text(
            np.stack(term_hashes, 1).ravel(), words.bounds * len(term_hashes)
        )
        values = np.sqrt(counts * np.sqrt(100 / (words.counts + 20))[rows])
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return cls(terms.view(np.int32), values.astype(np.float32), offsets)

    @classmethod
    def from_arrow(cls, column: pa.StructArray) -> "TermRows":
        """Build the matrix from a column produced by :meth:`to_arrow`."""
        return cls(
            flatten_list_array(column.field("terms"))[0],
            *flatten_list_array(column.field("values")),
        )

    def to_arrow(self) -> pa.StructArray:
        """Convert to a struct array with a list of terms and a list of values per row."""
        terms, values = (
            to_list_array(self.bounds, flat) for flat in (self.terms, self.values)
        )
        return to_struct_array(terms=terms, values=values)

    def within(self, vocabulary: HashSet, size: int) -> "TermRows":
        """Map term hashes to indices in a table of ``size`` features, vocabulary terms first.

        Out-of-vocabulary terms are hashed into the remaining buckets, or dropped if there are none.
        """
        known_entries, vocab_indices = vocabulary.find(self.terms)
        num_oov_buckets = size - len(vocabulary.hashes)
        if not num_oov_buckets:
            offsets = np.searchsorted(known_entries, self.bounds)
            return TermRows(
                vocab_indices.astype(np.int32), self.values[known_entries], offsets
            )
        feature_indices = len(vocabulary.hashes) + self.terms % num_oov_buckets
        feature_indices[known_entries] = vocab_indices
        return TermRows(feature_indices, self.values, self.bounds)

    def take(self, rows: np.ndarray) -> "TermRows":
        """Select rows by index."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        entries = concat_ranges(self.bounds[rows], lengths)
        return TermRows(
            self.terms[entries], self.values[entries], lengths_to_offsets(lengths)
        )


@dataclass
class ToxicityModel:
    """A factorization machine: a ``bias``, plus a weight and a column of ``vectors`` per term.

    Vocabulary terms come first. Out-of-vocabulary terms share the remaining weights and columns.
    """

    vocabulary: HashSet
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def _forward(self, texts: TermRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-odds and, per entry, the sum of the other vectors in its text."""
        rows = offsets_to_row_indices(texts.bounds)
        num_texts = len(texts.bounds) - 1
        scaled_vectors = self.vectors[:, texts.terms] * texts.values
        other_sums = np.empty_like(scaled_vectors)
        for factor, entries in enumerate(scaled_vectors):
            other_sums[factor] = np.bincount(rows, entries, num_texts)[rows] - entries
        contributions = (
            self.weights[texts.terms] * texts.values
            + (scaled_vectors * other_sums).sum(axis=0) / 2
        )
        return self.bias + np.bincount(rows, contributions, num_texts), other_sums

    def gradient(
        self, texts: TermRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the weighted log loss with respect to bias, weights, vectors."""
        log_odds, other_sums = self._forward(texts)
        errors = (sigmoid(log_odds) - labels) * sample_weights
        entry_grads = errors[offsets_to_row_indices(texts.bounds)] * texts.values
        num_features = len(self.weights)
        term_grads = [
            np.bincount(texts.terms, grad, num_features)
            for grad in (entry_grads, *entry_grads * other_sums)
        ]
        return np.hstack([errors.sum(), *term_grads])

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic.

        Texts are never truncated. A null or empty text is scored from the bias alone.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = TermRows.of(texts).within(self.vocabulary, len(self.weights))
            return pa.array(sigmoid(self._forward(features)[0]))

        return apply_text_kernel(predict_proba, "double", text)


@dataclass(frozen=True)
class _AdaGrad:
    """AdaGrad on the log loss, with stronger L2 penalties on weights with less ``evidence``.

    The optimizer state has two rows: the flattened parameters (bias, weights, then vectors) and
    their accumulated squared gradients.
    """

    vocabulary: HashSet
    evidence: np.ndarray
    factors: int
    examples: int

    def _spread(
        self, bias: float, weights: float | np.ndarray, vectors: float
    ) -> np.ndarray:
        num_features = len(self.evidence)
        return np.hstack(
            [
                bias,
                np.full(num_features, weights),
                np.full(self.factors * num_features, vectors),
            ]
        )

    def start(self, bias: float) -> np.ndarray:
        """Return the initial state, with zero weights and small random vectors."""
        parameters = self._spread(bias, 0, 0)
        vectors = self.model(parameters).vectors
        vectors[...] = np.random.default_rng(0).normal(0, 0.02, vectors.shape)
        return np.stack([parameters, np.full_like(parameters, 1e-8)])

    def model(self, parameters: np.ndarray) -> ToxicityModel:
        """Return a model backed by views of ``parameters``, the first row of a state."""
        feature_params = parameters[1:].reshape(1 + self.factors, -1)
        return ToxicityModel(
            self.vocabulary, parameters[:1], feature_params[0], feature_params[1:]
        )

    def descend(
        self, state: np.ndarray, shard: pa.Array, steps: int, seed: int
    ) -> np.ndarray:
        """Return the state after ``steps`` updates on random mini-batches from one shard."""
        features = shard.field("features")
        labels = shard.field("label").to_numpy()
        texts = TermRows.from_arrow(features).within(
            self.vocabulary, len(self.evidence)
        )
        learning_rates = self._spread(WEIGHT_RATE, WEIGHT_RATE, VECTOR_RATE)
        weight_penalties = 1000 / np.maximum(self.evidence, 1) ** 2 / self.examples
        penalties = self._spread(0, weight_penalties, self.examples**-0.5)

        parameters, squared_grads = state = state.copy()
        model = self.model(parameters)
        rng = np.random.default_rng(seed)
        for _ in range(steps):
            rows, counts = np.unique_counts(rng.integers(len(labels), size=BATCH_ROWS))
            gradients = (
                model.gradient(
                    texts.take(rows[chunk]),
                    labels[rows[chunk]],
                    counts[chunk] / BATCH_ROWS,
                )
                for chunk in iter_weighted_slices(
                    np.diff(texts.bounds)[rows] + 1, TERMS_AT_ONCE
                )
            )
            gradient = reduce(np.add, gradients)
            squared_grads += gradient**2
            step_sizes = learning_rates / np.sqrt(squared_grads)
            parameters -= step_sizes * gradient
            parameters /= 1 + step_sizes * penalties
        return state


def _shard_examples(sample: TrainingSample) -> DataFrame:
    """Hash-partition examples into shards of about ``SHARD_TERMS`` terms.

    The result has one row per shard, with its examples sorted by ID.
    """
    total_terms = sample.rows.agg(F.sum(F.size("features.terms") + 1)).first()[0]
    num_shards = math.ceil(total_terms / SHARD_TERMS)
    sharded = sample.rows.withColumn(
        "shard", pmod(xxhash64("doc_id"), num_shards).cast("int")
    )
    examples = sort_array(collect_list(struct("doc_id", "label", "features")))
    return materialize(
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .agg(examples.alias("rows"))
    )


def _train_and_average(
    optimizer: _AdaGrad, state: np.ndarray, shards: DataFrame, steps: int, seed: int
) -> np.ndarray:
    """Train on every shard from the same state and average the results, weighted by shard size."""
    chunk_offsets = np.append(np.arange(0, state.size, CHUNK_SIZE), state.size)
    chunk_ids = np.arange(len(chunk_offsets) - 1)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, rows in zip(batch["shard"], batch["rows"]):
                local_state = optimizer.descend(state, rows.values, steps, seed).ravel()
                values = to_list_array(
                    chunk_offsets,
                    np.float32(local_state * len(rows) / optimizer.examples),
                )
                shard_ids = pa.repeat(shard, len(chunk_ids))
                yield pa.record_batch(
                    {"shard": shard_ids, "piece": chunk_ids, "values": values}
                )

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        values = flatten_list_array(chunks.sort_by("shard")["values"])[0].reshape(
            len(chunks), -1
        )
        return pa.table({"piece": chunks["piece"][:1], "values": [values.sum(axis=0)]})

    chunks_df = shards.mapInArrow(
        train_shards, "shard int, piece bigint, values array<float>"
    )
    sums = (
        chunks_df.groupBy("piece")
        .applyInArrow(sum_chunks, "piece bigint, values array<float>")
        .toArrow()
    )
    return (
        flatten_list_array(sums.sort_by("piece")["values"])[0]
        .astype(float)
        .reshape(state.shape)
    )


def _select_vocabulary(
    sample: TrainingSample, telling_terms: int, frequent_terms: int
) -> pa.Table:
    """Select the most discriminative and the most frequent terms.

    A term's ``evidence`` is its G statistic times its absolute log odds ratio.
    """
    total = sample.positives + sample.negatives
    occurrences = sample.rows.select("label", explode("features.terms").alias("term"))
    term_counts = occurrences.groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    )
    doc_freq = col("texts")
    toxic_freq = col("toxic")
    cells = (
        toxic_freq,
        sample.positives - toxic_freq,
        doc_freq - toxic_freq,
        sample.negatives - doc_freq + toxic_freq,
    )
    marginals = doc_freq, total - doc_freq, lit(sample.positives), lit(sample.negatives)

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    g_statistic = 2 * (sum_xlogx(*cells, lit(total)) - sum_xlogx(*marginals))
    priors = [
        count / total
        for count in (sample.positives, sample.negatives)
        for _ in range(2)
    ]
    log_counts = [log(cell + prior) for cell, prior in zip(cells, priors)]
    evidence = g_statistic * F.abs(
        log_counts[0] - log_counts[1] - log_counts[2] + log_counts[3]
    )
    scored = term_counts.select(
        "term", "texts", g_statistic.alias("g"), evidence.alias("evidence")
    )
    discriminative = scored.filter(col("g") >= G_TEST_CRITICAL_VALUE).orderBy(
        desc("g"), "term"
    )
    frequent = scored.orderBy(desc("texts"), "term")
    selected = discriminative.limit(telling_terms).union(frequent.limit(frequent_terms))
    return selected.select("term", "evidence").toArrow()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    telling_terms: int = 4096,
    frequent_terms: int = 256,
    shared_places: int = 2**16,
    factors: int = 4,
    steps: int = 500,
    mixings: int = 4,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, using the ``doc_id`` and ``label`` columns of ``labels``.

    Training uses at most ``max_rows`` texts, sampled by :func:`draw_labelled_sample`. Spark counts
    their terms, and the most discriminative and most frequent ones each get a dedicated weight and
    vector. The rest are hashed into ``shared_places`` buckets, since any term may matter in an
    interaction. Each shard runs ``steps`` steps over ``mixings`` rounds of parameter averaging.

    Texts are never truncated. Longer texts produce more shards rather than larger ones, and only
    the parameters are collected to the driver. Columns other than IDs, texts and labels are
    ignored, and null text is treated as empty. If either class is missing, as with empty input, the
    model predicts a constant: the smoothed positive rate, or 0 if there are no toxic examples.
    """
    features = apply_text_kernel(
        lambda texts: TermRows.of(texts).to_arrow(), _TERMS_SCHEMA, col("text")
    )
    with temporary_tables(docs.sparkSession):
        sample = draw_labelled_sample(docs, labels, features, max_rows)
        bias = prior_log_odds(np.repeat([0, 1], [sample.negatives, sample.positives]))
        if not (sample.positives and sample.negatives):
            bias, empty_hashes = np.array(
                bias if sample.positives else -np.inf
            ), np.empty(0, np.int32)
            return ToxicityModel(
                HashSet(empty_hashes), bias, np.empty(0), np.empty((0, 0))
            )

        selected_terms = _select_vocabulary(sample, telling_terms, frequent_terms)
        hashes, first_indices = np.unique(
            selected_terms["term"].to_numpy(), return_index=True
        )
        evidence = np.pad(
            selected_terms["evidence"].to_numpy()[first_indices], (0, shared_places)
        )
        optimizer = _AdaGrad(
            HashSet(hashes), evidence, factors, sample.negatives + sample.positives
        )
        state, shards = optimizer.start(bias), _shard_examples(sample)
        for round_idx in range(mixings):
            state = _train_and_average(
                optimizer, state, shards, math.ceil(steps / mixings), round_idx
            )
    model = optimizer.model(state[0])
    model.bias += sample.shift
    return model


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, preserving all columns.

    Scores depend only on the text, so null IDs and duplicate rows need no special handling.
    """
    return docs.filter(model.score(docs["text"]) < threshold)
