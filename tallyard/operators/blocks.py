"""Pack token sequences into fixed-length blocks for language models."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from tallyard.functions.evaluation import evaluate_once
from tallyard.operators.ordering import with_running_sum

MAX_VOCABULARY_BYTES = 64 * 2**20


def pack_blocks_per_row(
    df: DataFrame, key: str, tokens: Column, block_size: int
) -> DataFrame:
    """Split each row's tokens into full blocks, numbered from 0, without a shuffle."""
    tokens_df = df.select(key, evaluate_once(tokens).alias("tokens"))
    placeholders = array_repeat(
        lit(0), floor(array_size("tokens") / block_size).cast("int")
    )
    blocks = transform(
        placeholders, lambda _, i: F.slice("tokens", i * block_size + 1, block_size)
    )
    return tokens_df.select(key, posexplode(blocks).alias("block_no", "tokens"))


def pack_blocks_across_rows(
    df: DataFrame,
    tokens_col: str,
    order_by: Sequence[str],
    by: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Split each group's concatenated tokens into full blocks, dropping the final partial block.

    A running sum gives each row's token offset within its group, so rows are sliced independently.
    Each aggregation collects only the segments of a single block.
    """
    non_empty_df = df.filter(array_size(tokens_col) > 0)
    offsets_df = with_running_sum(
        non_empty_df, array_size(tokens_col), order_by, by, before="start"
    )
    start = col("start")
    block_no = col("block_no")
    end = start + array_size(tokens_col)
    segment_start = greatest(start, block_no * block_size)
    segment_end = least(end, (block_no + 1) * block_size)
    segment = F.slice(
        tokens_col,
        (segment_start - start + 1).cast("int"),
        (segment_end - segment_start).cast("int"),
    )
    overlapping_blocks = sequence(
        floor(start / block_size), floor((end - 1) / block_size)
    )
    return (
        offsets_df.withColumn("block_no", explode(overlapping_blocks))
        .filter((block_no + 1) * block_size <= col("total"))
        .select(*by, "block_no", struct(start, segment.alias("tokens")).alias("piece"))
        .groupBy(*by, "block_no")
        .agg(flatten(sort_array(collect_list("piece"))["tokens"]).alias(tokens_col))
    )


def encode_subword_ids(
    spark: SparkSession, text: Column, vocab_path: str, end_token: str
) -> Column:
    """Encode untruncated texts with a ``tokenizers`` JSON file, appending ``end_token`` to each.

    The file can be on any storage that Spark can read. Special token strings that appear in the
    input are encoded as ordinary text.
    """
    vocab_df = spark.read.format("binaryFile").load(vocab_path)
    vocab_row = (
        vocab_df.filter(col("length") <= MAX_VOCABULARY_BYTES).select("content").first()
    )
    if vocab_row is None:
        raise ValueError(f"{vocab_path} is empty or too large to be a vocabulary")
    tokenizer_json = spark.sparkContext.broadcast(vocab_row.content.decode("utf-8"))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        end_id = tokenizer.token_to_id(end_token)
        if end_id is None:
            raise ValueError(f"{vocab_path} has no token {end_token}")
        for texts in batches:
            encodings = (
                tokenizer.encode(t, add_special_tokens=False) for t in texts.to_pylist()
            )
            yield pa.array(
                ([*encoding.ids, end_id] for encoding in encodings),
                pa.list_(pa.int32()),
            )

    return arrow_udf(encode, "array<int>")(coalesce(text, lit("")))
