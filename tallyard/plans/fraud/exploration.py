"""Exploratory analysis of transactions: feature distributions and class separation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from tallyard.operators.charts import histogram, histogram_2d
from tallyard.operators.columns import melt
from tallyard.operators.metrics import roc_area
from tallyard.operators.profiling import describe
from tallyard.operators.quantiles import approximate_quartiles
from tallyard.plans.fraud.datasets import FEATURES
from tallyard.sources.tables import load

NUMERIC_COLUMNS = (*FEATURES, "is_fraud")
# Feature pairs that analysts review as scatter plots.
SCATTER_FEATURE_PAIRS = (
    ("v9", "v10"),
    ("v16", "v17"),
    ("v18", "v17"),
    ("v1", "v3"),
    ("v1", "v2"),
)


def fraud_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric column."""
    return describe(load(spark, data_dir, "card_transactions"), NUMERIC_COLUMNS)


def fraud_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per feature and class in a single pass."""
    long_df = melt(load(spark, data_dir, "card_transactions"), FEATURES, ["is_fraud"])
    return approximate_quartiles(long_df, "value", ["is_fraud", "column_name"])


def fraud_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin histogram for each numeric column."""
    long_df = melt(load(spark, data_dir, "card_transactions"), NUMERIC_COLUMNS)
    return histogram(long_df, "value", ["column_name"])


def fraud_amount_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate amount histograms for fraudulent and normal transactions."""
    return histogram(load(spark, data_dir, "card_transactions"), "amount", ["is_fraud"])


def fraud_spread_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of fraudulent and normal transactions for five feature pairs."""
    class_filters = {
        "normal_count": col("is_fraud") == 0,
        "fraud_count": col("is_fraud") == 1,
    }
    return histogram_2d(
        load(spark, data_dir, "card_transactions"), SCATTER_FEATURE_PAIRS, class_filters
    )


def fraud_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact ROC AUC as a univariate predictor of fraud."""
    long_df = melt(load(spark, data_dir, "card_transactions"), FEATURES, ["is_fraud"])
    auc_df = roc_area(long_df, "is_fraud", "value", ["column_name"])
    return auc_df.withColumn("separation", greatest("auc", 1 - col("auc")))
