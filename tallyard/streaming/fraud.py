"""Streaming fraud scoring for card payments."""

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.classifiers import with_score
from tallyard.plans.fraud.datasets import examples, load_examples, with_split
from tallyard.plans.fraud.models import forest, train
from tallyard.sources.releases import iter_complete_releases, get_current_path, publish
from tallyard.sources.scratch import new_scratch_path
from tallyard.sources.tables import get_table_path
from tallyard.streaming.runtime import run_append_stream, read_stream


def _snapshot_model(
    spark: SparkSession, model: RandomForestClassificationModel, output: str
) -> None:
    with publish(spark, f"{output}/model") as release:
        model.save(release.path("forest"))


def _score_new_payments(
    spark: SparkSession, payments_path: str, output: str, every: str | None = None
) -> DataFrame:
    model = RandomForestClassificationModel.load(
        get_current_path(spark, f"{output}/model", "forest")
    )
    scores = with_score(
        model, examples(read_stream(spark, payments_path, "card_transactions"))
    )
    return run_append_stream(scores.drop("features"), output, "scores", every)


def run_stream_fraud_scores(
    spark: SparkSession,
    *,
    model: str,
    payments: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming payment once with a saved random forest, and return all scores so far.

    The first run snapshots the model under ``output``. Later runs reuse that snapshot,
    so the output table never mixes scores from different models.
    """
    if not any(iter_complete_releases(spark, f"{output}/model")):
        _snapshot_model(spark, RandomForestClassificationModel.load(model), output)
    return _score_new_payments(spark, payments, output, every)


def stream_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest, stream all payments through it and return their scores."""
    output = new_scratch_path(spark, "stream")
    _snapshot_model(
        spark, train(forest(), with_split(load_examples(spark, data_dir))), output
    )
    scores = _score_new_payments(
        spark, get_table_path(data_dir, "card_transactions"), output
    )
    # The split depends only on the IDs, so recomputing it reproduces the split used in training.
    return with_split(scores).select(
        "txn_id", "split", "is_fraud", "score", "predicted"
    )
