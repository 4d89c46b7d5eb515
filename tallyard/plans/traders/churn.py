"""Classify each trader's churn risk as High, Medium or Low."""

from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import StructType

from tallyard.operators import metrics
from tallyard.operators.charts import histogram_2d
from tallyard.operators.encoding import Encoding
from tallyard.operators.sampling import split_label
from tallyard.operators.stages import TableEncoder, fit_pipeline_model, with_predictions
from tallyard.sources.files import read_csv
from tallyard.sources.releases import get_current_path, publish
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import SCHEMAS, load

CATEGORICAL_COLUMNS = ("gender", "marital_status", "homeowner")
NUMERIC_COLUMNS = (
    "age",
    "children",
    "est_income",
    "days_since_last_trade",
    "total_value_traded",
)
RISK_LEVELS = ("High", "Medium", "Low")
TEST_FRACTION = Fraction(1, 4)


def prepare_features(traders_df: DataFrame) -> DataFrame:
    """Index the label, impute and one-hot encode categoricals, and standardize numeric columns."""
    encoding = Encoding.learn(
        traders_df, ["churn_risk", *CATEGORICAL_COLUMNS], NUMERIC_COLUMNS
    )
    return traders_df.select(
        "trader_id",
        encoding.number_of("churn_risk").alias("label"),
        *[encoding.filled(name).alias(name) for name in CATEGORICAL_COLUMNS],
        encoding.one_hot(CATEGORICAL_COLUMNS).alias("one_hot"),
        *[encoding.standardized(name).alias(f"{name}_z") for name in NUMERIC_COLUMNS],
    )


def with_split(traders_df: DataFrame, seed: int = 0) -> DataFrame:
    """Add a deterministic ``split`` column: ``test`` for 25% of traders, otherwise ``train``."""
    return traders_df.withColumn(
        "split", split_label(traders_df, ["trader_id"], TEST_FRACTION, seed)
    )


def train(df: DataFrame, seed: int = 0) -> PipelineModel:
    """Fit the feature encoder and a shallow random forest on the labelled training rows only."""
    train_df = df.filter("split = 'train' AND churn_risk IS NOT NULL")
    classifier = RandomForestClassifier(numTrees=100, maxDepth=2, seed=seed)
    encoder = TableEncoder(CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)
    return fit_pipeline_model(
        encoder, classifier, train_df, ["trader_id"], "churn_risk"
    )


def score_churn_risk(
    model: PipelineModel, traders_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Score each trader independently of the other rows. No label column is required.

    The output has ``trader_id``, the ``extra_cols``, the model's ``features``, the probability of
    each risk level (0 for levels absent from the training data) and the ``predicted_risk``.
    """
    probs = [zeroifnull(col("probabilities")[risk]) for risk in sorted(RISK_LEVELS)]
    input_df = traders_df.select(
        "trader_id", *extra_cols, *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS
    )
    return with_predictions(model, input_df).select(
        "trader_id",
        *extra_cols,
        "features",
        *[
            prob.alias(f"p_{risk.lower()}")
            for risk, prob in zip(sorted(RISK_LEVELS), probs)
        ],
        col("predicted").alias("predicted_risk"),
    )


def _predict_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    scores_df = score_churn_risk(model, df, "split", "churn_risk")
    return scores_df.select("trader_id", "split", "churn_risk", "predicted_risk")


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and encoded features for each trader."""
    return prepare_features(load(spark, data_dir, "traders"))


def churn_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return each trader's predicted churn risk."""
    split_df = with_split(load(spark, data_dir, "traders"))
    return _predict_risk(train(split_df), split_df)


def churn_spread_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2D histograms of churn classes over income, days since last trade and value traded."""
    column_pairs = [
        ("est_income", "days_since_last_trade"),
        ("est_income", "total_value_traded"),
        ("days_since_last_trade", "total_value_traded"),
    ]
    class_conditions = {
        f"{risk.lower()}_count": col("churn_risk") == risk for risk in RISK_LEVELS
    }
    return histogram_2d(
        load(spark, data_dir, "traders"), column_pairs, class_conditions
    )


def run_churn_forest(
    spark: SparkSession,
    *,
    traders: str,
    output: str,
    seed: int = 0,
    multiline: bool = False,
) -> None:
    """Train the churn model on trader CSV files and predict each trader's risk.

    Publishes the ``model`` (including preprocessing and class labels), the ``predictions`` table,
    the ``quarantined_records`` and ``unfit_cells`` reports, and the test set evaluation reports
    ``confusion_matrix``, ``class_report`` and ``class_frequencies``.
    """
    records = read_csv(spark, traders, SCHEMAS["traders"], multiline=multiline)
    split_df = with_split(materialize(records.rows), seed)
    model = train(split_df, seed)
    with publish(spark, output) as release:
        release.rejects(records)
        model.save(release.path("model"))
        test_df = release.table("predictions", _predict_risk(model, split_df)).filter(
            "split = 'test'"
        )
        metric_args = test_df, "churn_risk", "predicted_risk"
        release.csv("confusion_matrix", metrics.confusion_matrix(*metric_args))
        release.csv("class_report", metrics.classification_report(*metric_args))
        release.csv("class_frequencies", metrics.class_counts(*metric_args))


def run_churn_new_trader_scores(
    spark: SparkSession,
    *,
    model: str,
    traders: str,
    output: str,
    multiline: bool = False,
) -> None:
    """Score unlabelled traders from CSV files with a saved model, without refitting.

    ``model`` is the output directory of the ``churn_forest`` job; its latest model is used.
    Publishes the ``scores`` table and the ``quarantined_records`` and ``unfit_cells`` reports.
    """
    schema = StructType.fromDDL(SCHEMAS["traders"])
    input_schema = StructType(
        [schema[name] for name in ("trader_id", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)]
    )
    records = read_csv(spark, traders, input_schema.toDDL(), multiline=multiline)
    saved_model = PipelineModel.load(get_current_path(spark, model, "model"))
    with publish(spark, output) as release:
        release.rejects(records)
        release.table("scores", score_churn_risk(saved_model, records.rows))
