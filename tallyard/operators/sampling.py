"""Deterministic, hash-based sampling.

All randomness comes from hashing a row's key, so results do not depend on row order, file layout
or task retries. Keys must be unique.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

# The cutoff search (a radix select) resolves this many hash bits per pass ...
BITS_PER_PASS = 10
# ... until the remaining candidates are few enough to sort.
SORTABLE_ROWS = 100_000


def seeded_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a pseudo-random 64-bit hash of ``keys``; different salts give independent values."""
    return xxhash64(lit(f"{salt}/{seed}"), *keys)


def seeded_uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform pseudo-random number in [0, 1)."""
    return shiftrightunsigned(seeded_hash(keys, seed, salt), 11) / float(2**53)


def exact_sample_condition(
    df: DataFrame, keys: Sequence[str], fraction: Fraction, seed: int, salt: str
) -> Column:
    """Build a predicate that matches exactly ``ceil(fraction * n)`` of the table's ``n`` rows.

    The rows with the lowest hashes are selected. The cutoff is found by counting hashes by their
    leading bits, which reads only the keys and shuffles only counts. The predicate is a simple
    comparison, so it can also be applied to a streaming DataFrame.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must be between 0 and 1, not {fraction}")
    row_hash = seeded_hash(keys, seed, salt)
    candidates, target_rank = df.select(*keys), None
    for shift in range(64 - BITS_PER_PASS, -1, -BITS_PER_PASS):
        prefix = shiftright(row_hash, shift)
        counts = sorted(candidates.groupBy(prefix).count().collect())
        if target_rank is None:
            target_rank = math.ceil(
                fraction * sum(row_count for _, row_count in counts)
            )
        if target_rank == 0:
            return lit(False)
        for leading_bits, row_count in counts:
            if target_rank <= row_count:
                break
            target_rank -= row_count
        candidates = candidates.filter(prefix == leading_bits)
        if row_count <= SORTABLE_ROWS:
            break
    sorted_df = candidates.select(row_hash.alias("_lot"), *keys).orderBy("_lot", *keys)
    cutoff_row = sorted_df.offset(target_rank - 1).first()
    literals = [
        lit(value).cast(field.dataType)
        for value, field in zip(cutoff_row, sorted_df.schema)
    ]
    return struct(row_hash, *keys) <= struct(*literals)


def split_label(
    df: DataFrame, keys: Sequence[str], test_fraction: Fraction, seed: int
) -> Column:
    """Label exactly ``test_fraction`` of the rows (rounded up) ``test`` and the rest ``train``."""
    return when(
        exact_sample_condition(df, keys, test_fraction, seed, "split"), "test"
    ).otherwise("train")


def undersample(
    df: DataFrame,
    keys: Sequence[str],
    is_majority: Column,
    fraction: Fraction,
    seed: int,
) -> DataFrame:
    """Keep exactly ``fraction`` of the majority-class rows (rounded up) and all other rows."""
    is_sampled = exact_sample_condition(
        df.filter(is_majority), keys, fraction, seed, "undersample"
    )
    return df.filter(when(is_majority, is_sampled).otherwise(True))


def bounded_sample(
    df: DataFrame, keys: Sequence[str], rows: int, size: int
) -> DataFrame:
    """Sample at most ``size`` rows from a table of ``rows`` rows, to estimate range boundaries."""
    random_value = seeded_uniform(keys, 0, "sample")
    # Pre-filter to about twice the sample size so the final sort and limit process few rows.
    return (
        df.filter(random_value * rows < 2 * size + 100)
        .orderBy(random_value)
        .limit(size)
    )
