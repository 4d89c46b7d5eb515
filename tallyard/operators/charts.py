"""Summary tables for distribution charts, computed from the full dataset without sampling."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    stack,
    stddev_samp,
    when,
    zeroifnull,
)

from tallyard.functions.bands import equal_width_bin
from tallyard.functions.distributions import flush_to_zero, t_quantile
from tallyard.operators.joins import Lookup, lookup_join
from tallyard.operators.quantiles import exact_quartiles, value_counts

# Beyond this many bandwidths, a Gaussian kernel underflows to exactly 0 in double precision.
KERNEL_CUTOFF = 39


def _select_non_null_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return df.select(*by, col(column).cast("double").alias("value")).dropna()


def histogram(
    df: DataFrame, column: str, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count values in equal-width bins between each group's min and max, including empty bins.

    A group with a single distinct value uses a range of width 1 centered on that value.
    """
    values = _select_non_null_values(df, column, by)
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = Lookup(
        values.groupBy(*by).agg(
            (F.min("value") - margin).alias("low"),
            (F.max("value") + margin).alias("high"),
        )
    )
    low, high = col("low"), col("high")
    bin_no = equal_width_bin(col("value"), low, high, bins).alias("bin_no")
    counts = ranges.join_to(values, by).groupBy(*by, bin_no).count()
    all_bins = ranges.table.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    )
    return all_bins.join(counts, [*by, "bin_no"], "left").select(
        *by,
        "bin_no",
        (low + col("bin_no") * (high - low) / bins).alias("bin_low"),
        (low + (col("bin_no") + 1) * (high - low) / bins).alias("bin_high"),
        zeroifnull("count").alias("row_count"),
    )


def histogram_2d(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    classes: Mapping[str, Column],
    bins: int = 20,
) -> DataFrame:
    """Count rows per grid cell for each pair of columns, as an alternative to a scatter plot.

    ``classes`` maps each output count column to its filter condition. The grid spans each column's
    min to max, and empty cells are omitted.
    """
    columns = sorted({name for pair in pairs for name in pair})
    ranges = df.agg(
        *[array(F.min(name), F.max(name)).alias(name) for name in columns]
    ).first()

    def bin_column(name: str) -> Column:
        low, high = (lit(bound).cast("double") for bound in ranges[name])
        return when(
            df[name].isNotNull(), equal_width_bin(df[name], low, high, bins)
        ).alias(name)

    binned = df.select(
        *map(bin_column, columns),
        *[condition.alias(name) for name, condition in classes.items()],
    )
    stack_args = [value for x, y in pairs for value in (lit(x), lit(y), col(x), col(y))]
    cell_key = ("x_column", "y_column", "x_bin", "y_bin")
    stacked = binned.select(
        stack(lit(len(pairs)), *stack_args).alias(*cell_key), *classes
    ).dropna(subset=cell_key)
    return stacked.groupBy(*cell_key).agg(
        *[count_if(name).alias(name) for name in classes]
    )


def density_curve(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    *,
    margin: float,
    points: int = 100,
    resolution: int | None = None,
) -> DataFrame:
    """Return each group's Gaussian kernel density estimate on a uniform grid, using Scott's rule.

    The grid extends ``margin`` bandwidths beyond the min and max. The result is exact by default.
    With ``resolution``, values are first averaged in bins of ``1 / resolution`` bandwidths, which
    needs far fewer kernel evaluations. Groups with a single distinct value are omitted.
    """
    values = _select_non_null_values(df, column, by)
    bandwidth = stddev_samp("value") * F.pow(count("*"), -0.2)
    value_range = F.max("value") - F.min("value")
    grid_params = values.groupBy(*by).agg(
        count("*").alias("n"),
        when(value_range > 0, bandwidth).alias("h"),
        (F.min("value") - margin * bandwidth).alias("start"),
        ((value_range + 2 * margin * bandwidth) / (points - 1)).alias("step"),
    )
    grid_params = Lookup(grid_params.filter(col("h") > 0))
    value, h, start, step = map(col, ("value", "h", "start", "step"))
    x = start + col("point_no") * step

    if resolution is None:
        cluster, centroid = value, F.min(value)
    else:
        cluster = floor((value - start) / h * resolution)
        centroid = avg(value)
    weighted_values = (
        grid_params.join_to(values, by)
        .groupBy(*by, "h", "start", "step", cluster.alias("cluster"))
        .agg(centroid.alias("value"), count("*").alias("weight"))
    )
    first_point = greatest(floor((value - KERNEL_CUTOFF * h - start) / step), lit(0))
    last_point = least(
        ceil((value + KERNEL_CUTOFF * h - start) / step), lit(points - 1)
    )
    distance = (x - value) / h
    kernel_sums = (
        weighted_values.withColumn(
            "point_no",
            explode(sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .groupBy(*by, "point_no")
        .agg(F.sum(col("weight") * exp(-0.5 * distance * distance)).alias("mass"))
    )
    grid = grid_params.table.withColumn(
        "point_no", explode(sequence(lit(0), lit(points - 1)))
    )
    density = zeroifnull("mass") / (col("n") * h * math.sqrt(2 * math.pi))
    return grid.join(kernel_sums, [*by, "point_no"], "left").select(
        *by, "point_no", x.alias("x"), flush_to_zero(density).alias("density")
    )


def box_plot_summary(
    df: DataFrame, column: str, by: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Return each group's exact quartiles, whiskers and outlier count.

    Each whisker ends at the most extreme value within ``iqr_factor`` times the IQR of the box.
    """
    counts = value_counts(df.dropna(subset=list(by)), column, by)
    value, q1, q3 = map(col, ("value", "q1", "q3"))
    is_inlier = value.between(q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1))
    return (
        lookup_join(counts, exact_quartiles(counts, by), by)
        .groupBy(*by, "q1", "median", "q3")
        .agg(
            F.sum("weight").alias("n"),
            least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("weight"))).alias("outliers"),
        )
        .select(
            *by, "n", "whisker_low", "q1", "median", "q3", "whisker_high", "outliers"
        )
    )


def mean_confidence_interval(
    df: DataFrame, column: str, by: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Return each group's mean and Student's t-interval; groups with one value get null bounds."""
    groups = _select_non_null_values(df, column, by).groupBy(*by)
    groups = groups.agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
    )
    n, mean = col("n"), col("mean")
    half_width = when(
        n > 1, t_quantile((1 + confidence) / 2, n - 1) * col("std") / sqrt(n)
    )
    return groups.withColumn("half_width", half_width).select(
        *by,
        n,
        mean,
        (mean - col("half_width")).alias("ci_low"),
        (mean + col("half_width")).alias("ci_high"),
    )
