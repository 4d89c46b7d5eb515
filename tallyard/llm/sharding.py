"""Size-bounded sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard holds the rows whose hash starts with its prefix, and is split on the next bit only while it
is oversized. As a corpus grows, shards that still fit therefore keep their rows and shard IDs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyard.llm.tables import text_or_empty
from tallyard.operators.joins import lookup_join
from tallyard.operators.partitioning import get_shuffle_partitions
from tallyard.sources.scratch import materialize_with_metrics

SHARD_BYTES = 64 * 2**20
HASH_BITS = 62
# The first pass goes SPARE_BITS deeper than uniformly filled buckets would need. Each later pass
# goes STEP_BITS deeper than the previous one.
SPARE_BITS, STEP_BITS = 2, 10

_DEFAULT_SHARD_KEYS = ("doc_id", "text")


def _shard_hash(keys: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 64 - HASH_BITS).alias("hash")


def _hash_prefix(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth)


def _split_buckets(rows: DataFrame, max_bytes: int, first: int, last: int) -> DataFrame:
    """Split buckets from depth ``first`` to ``last``; ``is_open`` flags those to split further."""
    aggregations = (
        F.sum("shard_bytes").alias("shard_bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    row_stats = rows.selectExpr(
        "hash", "size AS shard_bytes", "hash AS low", "hash AS high"
    )
    leaves = row_stats.groupBy(_hash_prefix(last).alias("cell")).agg(*aggregations)
    leaves_by_depth = leaves.withColumn(
        "depth", explode(sequence(lit(first), lit(last)))
    )
    prefix = expr(f"shiftright(cell, {last} - depth)").alias("prefix")
    buckets = leaves_by_depth.groupBy("depth", prefix).agg(*aggregations)

    def needs_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    siblings = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_stats = (
        F.sum("shard_bytes").over(siblings),
        F.min("low").over(siblings),
        F.max("high").over(siblings),
    )
    flagged = buckets.select(
        "depth",
        "prefix",
        "shard_bytes",
        needs_split(col("shard_bytes"), col("low"), col("high")).alias("is_open"),
        ((col("depth") == first) | needs_split(*parent_stats)).alias("is_reached"),
    )
    return flagged.filter(f"is_reached AND (NOT is_open OR depth = {last})").drop(
        "is_reached"
    )


def _build_bucket_directory(
    rows: DataFrame, max_bytes: int, slot_bits: int
) -> DataFrame:
    """Map each ``slot``, a hash prefix of ``slot_bits`` bits, to its candidate buckets."""
    buckets = []
    first_depth = 0
    last_depth = slot_bits
    while True:
        split_df = _split_buckets(rows, max_bytes, first_depth, last_depth)
        pass_buckets, metrics = materialize_with_metrics(
            split_df, n_open=count_if("is_open")
        )
        buckets.append(pass_buckets.filter("NOT is_open"))
        if not metrics["n_open"]:
            break
        oversized = pass_buckets.filter("is_open").select("prefix")
        rows = lookup_join(
            rows.withColumn("prefix", _hash_prefix(last_depth)), oversized, ["prefix"]
        )
        first_depth = last_depth + 1
        last_depth = min(last_depth + STEP_BITS, HASH_BITS)

    min_hash = expr(f"shiftleft(prefix, {HASH_BITS} - depth)")
    max_hash = expr(f"shiftleft(prefix + 1, {HASH_BITS} - depth) - 1")
    slot_range = [
        shiftright(bound, HASH_BITS - slot_bits) for bound in (min_hash, max_hash)
    ]
    return reduce(DataFrame.unionByName, buckets).select(
        explode(sequence(*slot_range)).alias("slot"), "depth", "prefix", "shard_bytes"
    )


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    *,
    keys: Sequence[str] = _DEFAULT_SHARD_KEYS,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` ID and the shard's total ``shard_bytes``, at most ``max_bytes``.

    In binary, a shard ID is a 1 followed by the shard's prefix of the hash of ``keys``. A row's
    ``size`` defaults to the UTF-8 length of its text, or 0 for null or empty text. No shard is
    empty. Nulls are hashed like any other value. Rows with identical keys cannot be split, so
    they, or a single very long text, can exceed the limit; they then get a dedicated shard.
    Existing ``shard`` and ``shard_bytes`` columns are replaced and all others are preserved. Empty
    input returns no rows. The input is scanned twice, so it must not change between scans.
    """
    size = zeroifnull(octet_length(text_or_empty()) if size is None else size).cast(
        "bigint"
    )
    row_sizes, metrics = materialize_with_metrics(
        docs.select(_shard_hash(keys), size.alias("size")),
        total=zeroifnull(F.sum("size")),
    )
    uniform_depth = (metrics["total"] // max_bytes).bit_length()
    slot_bits = uniform_depth + SPARE_BITS
    estimated_shards = 2**uniform_depth
    hashed = docs.select(struct("*").alias("row"), _shard_hash(keys))
    with_slot = hashed.withColumn("slot", _hash_prefix(slot_bits))
    slots = row_sizes.select(_hash_prefix(slot_bits).alias("slot"))
    joined = lookup_join(
        with_slot,
        _build_bucket_directory(row_sizes, max_bytes, slot_bits),
        ["slot"],
        hot_in=slots,
    )
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in ("shard", "shard_bytes")
    ]
    return joined.filter(f"shiftright(hash, {HASH_BITS} - depth) = prefix").select(
        *[col("row")[name].alias(name) for name in passthrough_columns],
        expr("shiftleft(1L, depth) + prefix").alias(
            "shard", metadata={"count": estimated_shards}
        ),
        "shard_bytes",
    )


def repartition_by_shard(
    sharded_df: DataFrame, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Co-locate each shard's rows in one partition; oversized shards are salted across several.

    The partition count is at least the estimated shard count, regardless of the session's shuffle
    partition setting.
    """
    estimated_shards = sharded_df.schema["shard"].metadata.get("count", 1)
    num_partitions = max(
        estimated_shards, get_shuffle_partitions(sharded_df.sparkSession)
    )
    salt = when(col("shard_bytes") > max_bytes, spark_partition_id())
    salted = sharded_df.select(struct("*").alias("row"), "shard", salt.alias("spread"))
    return (
        salted.repartition(num_partitions, "shard", "spread")
        .select("row.*")
        .sortWithinPartitions("shard")
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES, **options
) -> DataFrame:
    """Write each shard as a Parquet file in ``<path>/shard=<number>`` and return the written rows.

    The path must not exist. See :func:`assign_shards` for ``options`` and edge cases.
    """
    partitioned = repartition_by_shard(
        assign_shards(docs, max_bytes, **options), max_bytes
    )
    partitioned.write.partitionBy("shard").parquet(path, compression="zstd")
    return (
        docs.sparkSession.read.schema(partitioned.schema)
        .parquet(path)
        .select(partitioned.columns)
    )
