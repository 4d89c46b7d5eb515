"""Cross-document line deduplication using only column expressions.

Only hashes and positions are sorted. The result is a small bitmap per document, which can be
stored and applied the next time the texts are read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tallyard.functions.evaluation import evaluate_once
from tallyard.llm.tables import TextLookup, text_or_empty
from tallyard.operators.partitioning import has_hot_key, get_shuffle_partitions
from tallyard.sources.scratch import materialize, materialize_with_count

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_DOCUMENT = ["doc_id", "text_hash", "n_lines"]
_KEY = ["high_hash", "low_hash"]
# Hot keys are salted into buckets of at most roughly this fraction of a task's rows.
_SALT_TASK_FRACTION = 0.25


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash normalized lines to 128 bits, keeping long lines and each document's first line."""
    split_docs = docs.select(
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        split(text_or_empty(), "\n").alias("lines"),
    )
    lines = split_docs.select(
        "doc_id",
        "text_hash",
        size("lines").cast("bigint").alias("n_lines"),
        posexplode("lines").alias("position", "line"),
    )
    trimmed = btrim("line", lit(_ASCII_WHITESPACE))
    # Both branches lowercase only A-Z; lower() is much faster, but only safe on ASCII input.
    is_ascii = length(trimmed) == octet_length(trimmed)
    key = when(is_ascii, lower(trimmed)).otherwise(translate(trimmed, _UPPER, _LOWER))
    keyed = lines.select(*_DOCUMENT, "position", evaluate_once(key).alias("key"))
    return keyed.select(
        *_DOCUMENT,
        "position",
        (length("key") >= min_chars).alias("is_long"),
        *[xxhash64(lit(name), "key").alias(name) for name in _KEY],
    ).filter(col("is_long") | (col("position") == 0))


def _salt_hot_keys(lines: DataFrame, n_rows: int) -> DataFrame:
    """Salt hot keys into buckets, adding a sentinel row with the key's first document to each."""
    rows_per_bucket = max(
        n_rows * _SALT_TASK_FRACTION / get_shuffle_partitions(lines.sparkSession), 1
    )
    n_buckets = ceil(count("*") / rows_per_bucket).cast("int")
    hot_keys = lines.filter(has_hot_key(lines, _KEY)).groupBy(*_KEY)
    hot_keys = materialize(
        hot_keys.agg(F.min("doc_id").alias("doc_id"), n_buckets.alias("shares"))
    )
    sentinels = hot_keys.select(
        *_KEY, "doc_id", explode(sequence(lit(0), col("shares") - 1)).alias("share")
    )
    # Hashing the partition id spreads out even duplicate rows, and is stable across task retries.
    hashed = lines.withColumn(
        "lot", F.hash(spark_partition_id(), *_DOCUMENT, "position")
    )
    # Safe to broadcast: hot key detection returns a bounded number of keys.
    salted = hashed.join(broadcast(hot_keys.drop("doc_id")), _KEY, "left")
    salt = coalesce(pmod("lot", "shares"), lit(0)).alias("share")
    salted = salted.select(*_KEY, salt, *_DOCUMENT, "position")
    return salted.unionByName(sentinels, allowMissingColumns=True)


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return each key's lines outside its first document, using a running window."""
    keys = [*_KEY, "share"]
    order = [col("doc_id").asc_nulls_last(), col("position").asc()]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sorted_lines = lines.repartitionByRange(*keys).sortWithinPartitions(*keys, *order)
    with_owner = sorted_lines.withColumn("owner", first("doc_id").over(window))
    return with_owner.filter(~col("doc_id").eqNullSafe(col("owner"))).select(
        *_DOCUMENT, "position"
    )


def compute_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Compute bitmaps of the lines to keep, retaining each shared line only in its first document.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z; those shorter than ``min_chars`` code points are always kept. The document
    with the smallest ``doc_id`` keeps all its occurrences of a line.

    Returns ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep`` for each document.
    ``keep`` maps ``position // 64`` to a 64-bit word whose bit ``position % 64`` is set if the line
    is kept. Words with no dropped lines are omitted.

    A null or empty text counts as one empty line, and the number of lines is not limited. Rows with
    the same id count as one document, as do all rows with a null id, which sort last; each of their
    distinct texts gets one bitmap. Other columns are ignored, and empty input returns no rows.
    """
    lines, n_rows = materialize_with_count(_hash_lines(docs, min_chars))
    dropped = _find_duplicate_lines(
        _salt_hot_keys(lines.filter("is_long"), n_rows)
    ).select(
        *_DOCUMENT,
        shiftright("position", 6).alias("word"),
        expr("shiftleft(1L, position % 64)").alias("bits"),
    )
    all_docs = lines.filter(col("position") == 0).select(*_DOCUMENT)
    drop_bits = dropped.unionByName(all_docs, allowMissingColumns=True)
    drop_masks = drop_bits.groupBy(*_DOCUMENT, "word").agg(bit_or("bits").alias("bits"))
    entry = when(col("word").isNotNull(), struct("word", bitwise_not("bits")))
    return drop_masks.groupBy(*_DOCUMENT).agg(
        zeroifnull(F.sum(bit_count("bits"))).alias("n_dropped"),
        map_from_entries(sort_array(collect_list(entry))).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, original ``n_lines``, ``n_dropped`` and filtered ``text``.

    A null text becomes empty. A row without a matching bitmap, e.g. because its text has changed,
    keeps all its lines. Texts are not shuffled if the set of bitmaps that drop lines is small.
    """

    def is_kept(_: Column, position: Column) -> Column:
        return bit_get(col("words")[shiftright(position, 6)], position % 64) == 1

    # Wrap the id in a struct to make the join null-safe.
    join_keys = ["owner", "text_hash"]
    doc_key = struct("doc_id").alias("owner")
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    texts = docs.select("doc_id", doc_key, text_or_empty().alias("text"), text_hash)
    keep_maps = bitmaps.filter("n_dropped > 0").select(
        doc_key, "text_hash", "n_dropped", "keep"
    )
    joined = TextLookup(keep_maps).join_to(texts, join_keys, "left")
    split_docs = joined.select(
        "doc_id", "n_dropped", "keep", split("text", "\n").alias("lines")
    )
    word_indices = sequence(lit(0), shiftright(size("lines") - 1, 6))
    keep_masks = transform(
        word_indices, lambda index: coalesce(col("keep")[index], lit(-1))
    )
    return split_docs.withColumn("words", evaluate_once(keep_masks)).select(
        "doc_id",
        size("lines").cast("bigint").alias("n_lines"),
        zeroifnull("n_dropped").alias("n_dropped"),
        array_join(F.filter("lines", is_kept), "\n").alias("text"),
    )
