"""Single-pass Poisson bootstrap confidence intervals (Chamandy et al., 2012).

When ``n`` rows are resampled with replacement, each row's count is approximately an independent
Poisson(1) variable, so it can be derived from a hash. Rows are pre-aggregated into a bounded number
of random units per group and the units are resampled, so replicates add no per-row cost.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tallyard.functions.bands import case_when
from tallyard.operators.partitioning import get_shuffle_partitions
from tallyard.operators.sampling import seeded_hash, seeded_uniform

RESAMPLING_UNITS = 4096
# The probability of a larger weight is less than one in a billion.
MAX_WEIGHT = 12


def poisson_weight(uniform: Column) -> Column:
    """Convert a uniform value in [0, 1) to a Poisson(1) count using the inverse CDF."""
    cdf = accumulate(1 / math.e / math.factorial(count) for count in range(MAX_WEIGHT))
    branches = [(uniform < threshold, count) for count, threshold in enumerate(cdf)]
    return case_when(branches).otherwise(MAX_WEIGHT)


def bootstrap_means(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    keys: Sequence[str],
    replicates: int,
    seed: int,
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and ``std``, and the mean's ``shift`` per ``replicate``.

    ``keys`` identify a row. Rows with a null value or group key are ignored. A replicate with an
    empty resample has a null shift.
    """
    value = col(column).cast("double")
    units = (
        df.dropna(subset=[*by, column])
        .groupBy(
            *by, pmod(seeded_hash(keys, seed, "unit"), RESAMPLING_UNITS).alias("unit")
        )
        .agg(
            F.count("*").alias("size"),
            avg(value).alias("own"),
            var_pop(value).alias("var"),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *by)
    )

    def weighted_sum(per_row: Column | int) -> Column:
        return F.sum(col("size") * per_row).over(Window.partitionBy(*by))

    deviation = col("own") - col("mean")
    resampled_size = col("size") * col("weight")
    return (
        units.withColumns(
            {"n": weighted_sum(1), "mean": weighted_sum(col("own")) / weighted_sum(1)}
        )
        .withColumn(
            "std",
            sqrt(try_divide(weighted_sum(col("var") + deviation**2), col("n") - 1)),
        )
        .withColumn("replicate", explode(sequence(lit(1), lit(replicates))))
        .withColumn(
            "chance", seeded_uniform([*by, "unit", "replicate"], seed, "weight")
        )
        .withColumn("weight", poisson_weight(col("chance")))
        .groupBy(*by, "n", "mean", "std", "replicate")
        .agg(
            try_divide(F.sum(resampled_size * deviation), F.sum(resampled_size)).alias(
                "shift"
            )
        )
    )


def percentile_bounds(
    estimate: Column, shift: Column, confidence: float
) -> list[Column]:
    """Aggregate replicates into ``ci_low`` and ``ci_high``, clamped to include the estimate."""
    low, high = (percentile(shift, (1 + sign * confidence) / 2) for sign in (-1, 1))
    return [
        when(low > 0, estimate).otherwise(estimate + low).alias("ci_low"),
        when(high < 0, estimate).otherwise(estimate + high).alias("ci_high"),
    ]


def bootstrap_interval(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    keys: Sequence[str],
    confidence: float = 0.95,
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and ``std``, and a percentile interval for the mean.

    Unlike a Student's t-interval, it extends further towards the long tail of skewed data. Groups
    with one value get null bounds. Replicates are deterministic for any partitioning or row order.
    """
    means = bootstrap_means(df, column, by, keys, replicates, seed)
    shift = when(col("n") > 1, col("shift"))
    bounds = percentile_bounds(col("mean"), shift, confidence)
    return means.groupBy(*by, "n", "mean", "std").agg(*bounds)
