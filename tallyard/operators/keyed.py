"""Deduplicating, filtering and updating rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct, when


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row in ``order_by`` order.

    Spark also applies the window limit before the shuffle, so even a heavily skewed key shuffles
    only one row per input partition.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*[desc(name) for name in order_by])
    ranked = df.withColumn("_version", row_number().over(latest_first))
    return ranked.filter(col("_version") == 1).drop("_version")


def semi_join_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key appears in ``keys_df``."""
    return df.join(keys_df.select(key).distinct(), key, "left_semi")


def anti_join_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop the rows whose key appears in ``keys_df``."""
    return df.join(keys_df.select(key).distinct(), key, "left_anti")


def find_missing_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys of ``keys_df`` that are missing from ``df``."""
    return keys_df.select(key).dropna().distinct().join(df, key, "left_anti")


def update_by_key(
    df: DataFrame, updates: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Overwrite matching rows with the columns of ``updates``, and flag them in ``flag_col``.

    ``updates`` must have one row per key. Keys missing from ``df`` are not inserted.
    """
    update_cols = [name for name in updates.columns if name != key]
    joined = df.join(
        updates.select(key, struct(*update_cols).alias("_new")), key, "left"
    )
    is_matched = col("_new").isNotNull()
    values = {
        name: when(is_matched, col("_new")[name]).otherwise(col(name))
        for name in update_cols
    }
    return joined.withColumns(values).select(*df.columns, is_matched.alias(flag_col))
