"""Bounded sampling of labelled documents for training the text classifiers."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tallyard.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class TrainingSample:
    """Materialized training ``rows`` with ``doc_id``, ``label`` and ``features`` columns.

    Add ``shift`` to log-odds learned from the sample to restore the original class balance.
    """

    rows: DataFrame
    negatives: int
    positives: int
    shift: float


def draw_labelled_sample(
    docs: DataFrame, labels: DataFrame, features: Column, max_rows: int
) -> TrainingSample:
    """Draw a stratified sample of at most ``max_rows // 2`` documents per ``label``, by ID hash.

    Labels other than 0 and 1, and labels with null or unmatched IDs, are ignored. A document with
    both labels gets label 1, and duplicate documents are sampled only once.
    """
    count_exprs = {
        "negatives": expr("count_if(label = 0)"),
        "positives": expr("count_if(label = 1)"),
    }
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched, total_counts = materialize_with_metrics(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id"), **count_exprs
    )

    negatives, positives = (
        matched.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    featurized = sampled.select("doc_id", "label", features.alias("features"))
    deduplicated = featurized.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    rows, sample_counts = materialize_with_metrics(deduplicated, **count_exprs)

    downsampling_factors = {
        name: max(total_counts[name], 1) / max(sample_counts[name], 1)
        for name in count_exprs
    }
    return TrainingSample(
        rows,
        **sample_counts,
        shift=math.log(
            downsampling_factors["positives"] / downsampling_factors["negatives"]
        )
    )


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of the positive class, or 0 if ``labels`` is empty."""
    return math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -log_odds))
