"""Data profiling: column statistics, extreme values and group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyard.operators.columns import melt, get_numeric_columns
from tallyard.operators.quantiles import QUARTILES, exact_quartiles, value_counts


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, distinct count, mean, stddev, min, max and quartiles of numeric columns.

    Unlike in ``DataFrame.summary``, the quartiles are exact. All-null columns are omitted.
    """
    counts = value_counts(melt(df, columns), "value", ["column_name"])
    value = col("value")
    weight = col("weight")
    n = F.sum("weight")
    # Center on the median, which is within one stddev of the mean, to avoid catastrophic cancellation.
    centered = value - col("median")
    sum_of_squares = (
        F.sum(weight * centered * centered) - F.sum(weight * centered) ** 2 / n
    )
    # Safe to broadcast: the quartiles are one row per column, regardless of table size.
    return (
        counts.join(broadcast(exact_quartiles(counts, ["column_name"])), "column_name")
        .groupBy("column_name")
        .agg(
            n.alias("n"),
            F.count("*").alias("distinct_values"),
            (F.sum(weight * value) / n).alias("mean"),
            sqrt(try_divide(sum_of_squares, n - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.max(value).alias("max_value"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, numeric flag, counts and, if non-numeric, its top value."""
    numeric_cols = get_numeric_columns(df)
    # Adding 0 normalizes -0.0 to 0.0, so both cast to the same string.
    string_cols = [
        (df[name] + 0 if name in numeric_cols else df[name]).cast("string")
        for name in df.columns
    ]
    cells = df.select(posexplode(array(*string_cols)).alias("column_no", "value"))
    is_not_null = col("value").isNotNull()
    count = col("count")
    profiles = (
        cells.groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_not_null, count)).alias("non_null"),
            F.count("value").alias("distinct_values"),
            F.min(when(is_not_null, struct(-count, "value", count))).alias("top"),
        )
    )
    column_names = posexplode(lit(df.columns)).alias("column_no", "column_name")
    all_columns = df.sparkSession.range(1, numPartitions=1).select(column_names)
    is_numeric = col("column_name").isin(numeric_cols)
    return all_columns.join(profiles, "column_no", "left").select(
        "column_name",
        "column_no",
        is_numeric.alias("is_numeric"),
        *[
            zeroifnull(name).alias(name)
            for name in ("row_count", "non_null", "distinct_values")
        ],
        when(~is_numeric, col("top.value")).alias("top_value"),
        when(~is_numeric, col("top.count")).alias("top_count"),
    )


def find_extreme_rows(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Find all rows at each column's minimum and maximum; ``is_first`` marks the lowest key."""
    melted_df = melt(df, columns, [key])
    extremes = melted_df.groupBy("column_name").agg(
        F.min("value").alias("min"), F.max("value").alias("max")
    )
    # Safe to broadcast: two rows per column, regardless of table size.
    extremes = extremes.unpivot("column_name", ["min", "max"], "extreme", "value")
    extreme_rows = melted_df.join(broadcast(extremes), ["column_name", "value"])
    first_keys = extreme_rows.groupBy("column_name", "extreme").agg(
        F.min(key).alias("first_key")
    )
    return extreme_rows.join(broadcast(first_keys), ["column_name", "extreme"]).select(
        "column_name",
        "extreme",
        key,
        col("value").alias("extreme_value"),
        (col(key) == col("first_key")).alias("is_first"),
    )


def group_sizes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows in each group, excluding rows with a null key."""
    return df.dropna(subset=list(by)).groupBy(*by).agg(F.count("*").alias("row_count"))


def group_means(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return each group's row count and ``<column>_mean``, excluding rows with a null key."""
    means = [avg(name).alias(f"{name}_mean") for name in columns]
    return (
        df.dropna(subset=list(by))
        .groupBy(*by)
        .agg(F.count("*").alias("row_count"), *means)
    )


def group_sums(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return each group's ``<column>_sum`` (0 if all null), excluding rows with a null key."""
    sums = [zeroifnull(F.sum(name)).alias(f"{name}_sum") for name in columns]
    return df.dropna(subset=list(by)).groupBy(*by).agg(*sums)


def table_shape(df: DataFrame, label: str) -> DataFrame:
    """Return a single row with the table's row and column counts."""
    return df.agg(
        lit(label).alias("stage"),
        F.count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
    )
