"""Exact row positions and running aggregates for groups that are too large for one task.

A window function processes each group, or the whole table, in a single task. These operators
range-partition the sort order using sampled boundaries, so a large group spans many ranges, and run
the window within each range. Each range is prefixed with a synthetic offset row that holds the
aggregate of the group's preceding ranges.

The input is shuffled once but scanned several times, so materialize it if it is expensive to
compute. The sort order is ascending with nulls first and must have no ties within a group.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    exists,
    first,
    from_json,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tallyard.functions.evaluation import evaluate_once
from tallyard.operators.partitioning import get_shuffle_partitions
from tallyard.operators.sampling import bounded_sample

# Many small ranges balance the tasks and leave few rows to sort around a requested quantile.
ROWS_PER_RANGE = 8_000
RANGES_PER_TASK = 8
# Caps the sample size and the number of range boundaries, regardless of table size.
MAX_RANGES = 2**15
SAMPLES_PER_RANGE = 8
# Tables with up to this many rows are not worth sampling and use a single range.
SMALL_TABLE_ROWS = 50_000


def _bisection_boundaries(keys_df: DataFrame) -> Iterator[Column]:
    """Yield sampled split keys per binary search level: the median, each half's median, etc."""
    row_count = keys_df.count()
    if row_count <= SMALL_TABLE_ROWS:
        return
    target_ranges = max(
        row_count // ROWS_PER_RANGE,
        RANGES_PER_TASK * get_shuffle_partitions(keys_df.sparkSession),
    )
    num_ranges = min(target_ranges, MAX_RANGES)
    sample_df = bounded_sample(
        keys_df, ["_key"], row_count, SAMPLES_PER_RANGE * num_ranges
    )
    # Serializing to JSON lets keys of any type be converted to a literal in one step.
    sample = [
        key_json
        for (key_json,) in sample_df.orderBy("_key").select(to_json("_key")).collect()
    ]
    num_parts = 2
    while num_parts <= num_ranges:
        midpoints = ",".join(
            sample[i * len(sample) // num_parts] for i in range(1, num_parts, 2)
        )
        yield from_json(
            lit(f"[{midpoints}]"), ArrayType(keys_df.schema["_key"].dataType)
        )
        num_parts *= 2


def _assign_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_range`` id that increases with ``keys``, and a constant ``_table`` column."""
    ranged_df = df.withColumns({"_key": struct(*keys), "_range": lit(0)})
    for midpoints in _bisection_boundaries(ranged_df.select("_key")):
        in_upper_half = col("_key") >= get(midpoints, "_range")
        ranged_df = ranged_df.withColumn(
            "_range", 2 * col("_range") + in_upper_half.cast("int")
        )
    partition_keys = evaluate_once(struct("_range", lit(0).alias("_table")))
    return ranged_df.select(*df.columns, partition_keys.alias("_place")).select(
        *df.columns, "_place.*"
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_prefix_aggregates(
    ranged_df: DataFrame,
    offsets: DataFrame,
    aggregates: Mapping[str, Column],
    order_by: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Add ``aggregates`` computed over the offset row and the preceding rows in the same range."""
    window = _preceding_rows_window(["_range", *by], ["_is_row", *order_by])
    return (
        ranged_df.withColumn("_is_row", lit(True))
        .unionByName(offsets, allowMissingColumns=True)
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter("_is_row")
        .drop("_table", "_range", "_is_row")
    )


def with_running_sum(
    df: DataFrame,
    weight: Column,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    *,
    before: str = "before",
    total: str = "total",
    near: Sequence[float] = (),
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows, and over the whole group.

    If only certain quantiles are needed, pass their probabilities in ``near``. Ranges that contain
    none of them are then pruned before the shuffle.
    """
    ranged_df = _assign_ranges(df, [*by, *order_by]).withColumn(
        before, zeroifnull(weight)
    )
    range_sums = ranged_df.groupBy("_table", *by, "_range").agg(
        F.sum(before).alias("_size")
    )
    offsets = range_sums.withColumns(
        {
            before: zeroifnull(
                F.sum("_size").over(_preceding_rows_window(["_table", *by], ["_range"]))
            ),
            total: F.sum("_size").over(Window.partitionBy("_table", *by)),
        }
    )
    if near:
        lower = col(before) - 1
        upper = col(before) + col("_size")
        has_quantile = exists(
            lit([*near]), lambda p: (p * (col(total) - 1)).between(lower, upper)
        )
        # Safe to broadcast: at most MAX_RANGES ids, regardless of the number of groups.
        required_ranges = offsets.filter(has_quantile).select("_range").distinct()
        ranged_df = ranged_df.join(broadcast(required_ranges), "_range", "left_semi")
    aggregates = {before: F.sum(before), total: first(total)}
    return _with_prefix_aggregates(
        ranged_df, offsets.drop("_size"), aggregates, order_by, by
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    *,
    near: Sequence[float] = (),
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the group's ``total`` row count."""
    return with_running_sum(df, lit(1), order_by, by, before="position", near=near)


def with_running_max(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry in ``values`` with its maximum over the group's preceding rows."""
    ranged_df = _assign_ranges(df, [*by, *order_by]).withColumns(dict(values))
    max_exprs = {name: F.max(name) for name in values}
    window = _preceding_rows_window(["_table", *by], ["_range"])
    offsets = (
        ranged_df.groupBy("_table", *by, "_range")
        .agg(*[expr.alias(name) for name, expr in max_exprs.items()])
        .withColumns({name: expr.over(window) for name, expr in max_exprs.items()})
        .dropna(how="all", subset=list(values))
    )
    return _with_prefix_aggregates(ranged_df, offsets, max_exprs, order_by, by)


def take_first_n(
    df: DataFrame, order_by: Sequence[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows in ascending order, numbered from 1 in ``rank_col``."""
    row = struct(struct(*order_by).alias("_order"), *df.columns)
    top_rows = (
        df.orderBy(*order_by)
        .limit(count)
        .agg(sort_array(collect_list(row)).alias("rows"))
    )
    ranked_df = top_rows.select(posexplode("rows"))
    return ranked_df.select((col("pos") + 1).alias(rank_col), "col.*").drop("_order")
