"""Skew-tolerant joins for large tables in which a single key may account for many of the rows."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyard.operators.partitioning import has_hot_key, get_shuffle_partitions
from tallyard.sources.scratch import materialize_with_metrics

# Spark's default is lower because it must allow for size estimates based on compressed files.
DEFAULT_BROADCAST_THRESHOLD = "64m"
# Tables this small are broadcast regardless of the session threshold, being no larger than a task.
TINY_BYTES = 64 * 2**10
# Salt buckets per task for a hot key, and the cap on their total.
SALTS_PER_TASK, MAX_SALTS = 4, 4096


def salted_join(
    large_df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of ``large_df`` across many tasks.

    Rows with a hot key are spread over salt buckets, and the matching rows of ``other`` are
    replicated to every bucket. Detecting hot keys takes a scan of ``large_df``; if it is expensive
    to compute, pass the stored table that its keys come from as ``hot_in``.
    """
    num_salts = min(
        SALTS_PER_TASK * get_shuffle_partitions(large_df.sparkSession), MAX_SALTS
    )
    salts_per_key = when(
        has_hot_key(large_df if hot_in is None else hot_in, on), num_salts
    ).otherwise(1)
    # Hashing the partition ID spreads even exact duplicates, and is stable across task retries.
    hashable_cols = [
        name for name, dtype in large_df.dtypes if not re.search("map<|variant", dtype)
    ]
    salted = large_df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *hashable_cols), salts_per_key)
    )
    # Cast by type name, which does not constrain the nullability of a nested key's elements.
    other = other.withColumns(
        {name: other[name].cast(dict(large_df.dtypes)[name]) for name in on}
    )
    replicated = other.withColumn("_salt", explode(sequence(lit(0), salts_per_key - 1)))
    # Force a sort-merge join: Spark estimates from compressed file sizes and may broadcast too much.
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Give the most bytes that may be broadcast, by ``spark.sql.autoBroadcastJoinThreshold``."""
    setting = (
        spark.conf.get(
            "spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_THRESHOLD
        )
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return max(
        int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit), TINY_BYTES
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate in-memory row size: 8 bytes per field, 8 for null flags, plus variable-length data."""
    size = lit(8 * (1 + len(df.columns)))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(df[field.name]))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            # An element takes 8 bytes in memory and at least two characters as JSON.
            size += 4 * zeroifnull(octet_length(to_json(df[field.name])))
    return size


class Lookup:
    """A lookup table that is materialized and sized once, for joining to large tables.

    It is broadcast if its size is within :func:`get_broadcast_threshold`, which avoids shuffling
    the large side, and joined with :func:`salted_join` otherwise. Any extra ``aggregates`` are
    computed along with the size and exposed in ``measured``.
    """

    def __init__(self, table: DataFrame, **aggregates: Column):
        size = zeroifnull(F.sum(_estimate_row_bytes(table)))
        self.table, self.measured = materialize_with_metrics(
            table, size=size, **aggregates
        )
        self.is_empty = self.measured["size"] == 0

    @property
    def is_small(self) -> bool:
        """Return whether the table fits within the session's broadcast threshold."""
        return self.measured["size"] <= get_broadcast_threshold(self.table.sparkSession)

    def join_to(
        self,
        large_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        hot_in: DataFrame | None = None,
    ) -> DataFrame:
        """Inner or left join ``large_df`` to this table."""
        if self.is_small:
            return large_df.join(broadcast(self.table), list(on), how)
        return salted_join(large_df, self.table, on, how, hot_in=hot_in)


def lookup_join(
    large_df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``large_df`` to ``table`` through a single-use :class:`Lookup`."""
    return Lookup(table).join_to(large_df, on, how, hot_in=hot_in)
