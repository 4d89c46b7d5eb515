"""Shuffle partition sizing and hot key (data skew) detection."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, inline_outer, xxhash64

# Maximum tasks per core for a shuffle, unless the session's shuffle partition count is higher.
MAX_TASKS_PER_CORE = 16
# A key is hot once it holds an average partition's share of the rows, clamped to these bounds.
LEAST_HOT_SHARE, MOST_HOT_SHARE = 0.0005, 0.005


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(
    spark: SparkSession, total_work: int, min_per_task: int, max_per_task: int
) -> int:
    """Choose a task count: one per core given enough work, and more if tasks would be too large.

    Adaptive query execution sizes partitions by bytes, which would run an exploding join or a large
    pairwise comparison on only a few tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    target_tasks = max(
        1,
        min(cores, math.ceil(total_work / min_per_task)),
        math.ceil(total_work / max_per_task),
    )
    return min(
        target_tasks, max(get_shuffle_partitions(spark), MAX_TASKS_PER_CORE * cores)
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches every hot key of ``df``, with a few possible false positives.

    This scans the keys once, shuffles only sketches and finds at most ``2 / LEAST_HOT_SHARE`` keys.
    The predicate can be applied to any table whose key columns have the same names and types.
    """
    hot_share = min(
        max(1 / get_shuffle_partitions(df.sparkSession), LEAST_HOT_SHARE),
        MOST_HOT_SHARE,
    )
    key_hash = xxhash64(*keys)
    max_keys = math.ceil(2 / hot_share)
    # At this size, the sketch's error is under half a hot key's row count and it uses at most 200 KB.
    top_k = expr(f"approx_top_k(key, {max_keys}, {3 * max_keys})")
    top_keys, row_count = (
        df.select(key_hash.alias("key")).agg(top_k, F.count("*")).first()
    )
    return key_hash.isin(
        [key for key, count in top_keys if count >= hot_share * row_count / 2]
    )


@contextmanager
def hot_values(df: DataFrame, columns: Sequence[str]) -> Iterator[DataFrame]:
    """Yield a cached DataFrame of each column's hot values, with the input row count as ``rows``.

    The result is small enough that :func:`has_hot_key` treats all its values as hot, so it can
    replace ``df`` in that call for any single column. It is computed lazily, in one pass, on first
    use inside the ``with`` block.
    """
    hot_share = min(
        max(1 / get_shuffle_partitions(df.sparkSession), LEAST_HOT_SHARE),
        MOST_HOT_SHARE,
    )
    max_values = math.ceil(2 / hot_share)
    sketches = [
        expr(f"approx_top_k({name}, {max_values}, {3 * max_values})").alias(name)
        for name in columns
    ]
    hot_value_exprs = {
        name: F.filter(
            name, lambda entry: entry["count"] >= hot_share * col("rows") / 2
        )["item"]
        for name in columns
    }
    hot_arrays_df = df.agg(F.count("*").alias("rows"), *sketches).withColumns(
        hot_value_exprs
    )
    hot_values_df = hot_arrays_df.select(
        "rows", inline_outer(arrays_zip(*columns))
    ).cache()
    try:
        yield hot_values_df
    finally:
        hot_values_df.unpersist()
