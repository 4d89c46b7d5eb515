"""Training data for fraud models: train/test split, undersampling and oversampling."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from tallyard.operators.hashed_neighbors import near_neighbors
from tallyard.operators.neighbors import nearest_neighbors
from tallyard.operators.oversampling import scaled_neighbors, synthetic_rows
from tallyard.operators.profiling import group_sizes
from tallyard.operators.sampling import split_label, undersample
from tallyard.sources.releases import publish
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load, read_table

FEATURES = ("time_s", *(f"v{i}" for i in range(1, 29)), "amount")
TEST_FRACTION = Fraction(3, 10)
NORMAL_SAMPLE_FRACTION = Fraction(1, 10)
# Oversampling yields 500 fraud rows for every 102 in the input.
FRAUD_OVERSAMPLE_RATIO = Fraction(500, 102)
SPLIT_SEED, OVERSAMPLING_SEED = 0, 42
NEIGHBOR_SEARCH_METHODS = {
    "exact": nearest_neighbors,
    "hashed": near_neighbors,
    "scaled": scaled_neighbors,
}


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the feature columns into a ``features`` array column."""
    return array(*features).alias("features")


def examples(transactions: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return labeled examples with the columns ``txn_id``, ``is_fraud`` and ``features``."""
    return transactions.select("txn_id", "is_fraud", feature_array(features))


def with_split(
    df: DataFrame, keys: Sequence[str] = ("txn_id",), seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a deterministic ``split`` column: ``test`` for 30% of rows (rounded up), else ``train``."""
    return df.withColumn("split", split_label(df, keys, TEST_FRACTION, seed))


def undersampled(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Keep all fraud rows and a random 10% sample of normal transactions."""
    return undersample(
        df, ["txn_id"], col("is_fraud") == 0, NORMAL_SAMPLE_FRACTION, seed
    )


def oversample(
    df: DataFrame, seed: int = OVERSAMPLING_SEED, neighbors: str = "exact"
) -> DataFrame:
    """Add synthetic fraud rows to the output of :func:`examples`; originals have ``copy_no`` 0."""
    if neighbors not in NEIGHBOR_SEARCH_METHODS:
        raise ValueError(
            f"Neighbors are {' or '.join(NEIGHBOR_SEARCH_METHODS)}, not {neighbors}"
        )
    fraud_df = materialize(df.filter(col("is_fraud") == 1).select("txn_id", "features"))
    search_fn = NEIGHBOR_SEARCH_METHODS[neighbors]
    synthetic_df = synthetic_rows(
        fraud_df,
        "txn_id",
        "features",
        FRAUD_OVERSAMPLE_RATIO,
        seed,
        neighbors=search_fn,
    )
    return (
        df.withColumn("copy_no", lit(0))
        .unionByName(
            synthetic_df.withColumn("is_fraud", lit(1)), allowMissingColumns=True
        )
        .select("txn_id", "copy_no", "neighbor_id", "gap", "is_fraud", "features")
    )


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions in ``data_dir`` as labeled examples (see :func:`examples`)."""
    return examples(load(spark, data_dir, "card_transactions"))


def fraud_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70:30 train/test split of the transactions."""
    return with_split(
        load(spark, data_dir, "card_transactions").select("txn_id", "is_fraud")
    )


def fraud_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fraud rows and a random 10% sample of normal transactions."""
    return undersampled(load_examples(spark, data_dir))


def fraud_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions plus synthetic fraud rows interpolated between neighbors (SMOTE)."""
    return oversample(load_examples(spark, data_dir))


def fraud_oversample_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions plus synthetic fraud rows, finding neighbors on scaled features."""
    return oversample(load_examples(spark, data_dir), neighbors="scaled")


def fraud_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fraud row's five nearest neighbors within the fraud class."""
    fraud_df = load_examples(spark, data_dir).filter(col("is_fraud") == 1)
    return nearest_neighbors(fraud_df, "txn_id", "features")


def fraud_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fraud row's five approximate nearest fraud neighbors by random-projection LSH."""
    fraud_df = load_examples(spark, data_dir).filter(col("is_fraud") == 1)
    return near_neighbors(fraud_df, "txn_id", "features")


def run_fraud_train_test_split(
    spark: SparkSession, *, transactions: str, output: str, seed: int = SPLIT_SEED
) -> None:
    """Split the transactions into ``train`` and ``test`` tables and publish a ``sizes`` report."""
    df = with_split(read_table(spark, transactions, "card_transactions"), seed=seed)
    with publish(spark, output) as release:
        for split in ("train", "test"):
            release.table(split, df.filter(col("split") == split).drop("split"))
        release.csv("sizes", group_sizes(df, ["split"]))


def _publish_sample(sample_df: DataFrame, output: str) -> None:
    with publish(sample_df.sparkSession, output) as release:
        release.csv(
            "class_counts",
            group_sizes(release.table("sample", sample_df), ["is_fraud"]),
        )


def run_fraud_undersample(
    spark: SparkSession, *, transactions: str, output: str, seed: int = SPLIT_SEED
) -> None:
    """Publish the undersampled ``sample`` table and its ``class_counts`` report."""
    examples_df = examples(read_table(spark, transactions, "card_transactions"))
    _publish_sample(undersampled(examples_df, seed), output)


def run_fraud_oversample(
    spark: SparkSession,
    *,
    transactions: str,
    output: str,
    seed: int = OVERSAMPLING_SEED,
    neighbors: str = "exact",
) -> None:
    """Publish the oversampled ``sample`` table and its ``class_counts`` report.

    ``neighbors`` selects the search method: ``exact``, ``hashed`` (LSH, for a very large fraud
    class), or ``scaled`` (LSH on scaled features, so that all features have equal weight).
    """
    examples_df = examples(read_table(spark, transactions, "card_transactions"))
    _publish_sample(oversample(examples_df, seed, neighbors), output)
