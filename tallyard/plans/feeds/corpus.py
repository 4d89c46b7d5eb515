"""Prepare agreement texts for language model fine-tuning."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, floor, when

from tallyard.functions.text import normalize_line_breaks, words
from tallyard.operators.blocks import (
    pack_blocks_across_rows,
    pack_blocks_per_row,
    encode_subword_ids,
)
from tallyard.sources.files import read_whole_text_files
from tallyard.sources.releases import publish
from tallyard.sources.replies import get_delivered_files
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load

BLOCK_SIZE = 128
SPLITS = ("train", "validation")
VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"


def clean_files(files: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Replace each file's ``body`` with its split, cleaned text, and word and block counts.

    Files under ``validation/`` go to the validation split; all others go to the training split.
    """
    is_validation = col("file_name").startswith("validation/")
    return (
        files.filter(col("body").isNotNull())
        .withColumn("split", when(is_validation, "validation").otherwise("train"))
        .withColumn("clean_text", normalize_line_breaks(col("body")))
        .withColumn("token_count", array_size(words(col("body"))).cast("bigint"))
        .withColumn("block_count", floor(col("token_count") / block_size))
        .drop("body")
    )


def _default_vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary, or the folder of {VOCABULARY_FILE} in TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def build_subword_blocks(
    cleaned_df: DataFrame,
    order_by: str,
    vocabulary: str | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Tokenize and concatenate each split's texts, then pack them into blocks of ``token_ids``.

    Texts are ordered by ``order_by`` and each ends with an end-of-text token; empty texts are
    skipped. The vocabulary defaults to the byte-level BPE file in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or _default_vocabulary()
    token_ids = encode_subword_ids(
        cleaned_df.sparkSession, col("clean_text"), vocabulary, END_OF_TEXT
    )
    texts = cleaned_df.filter(col("clean_text") != "")
    encoded_df = materialize(
        texts.select("split", order_by, token_ids.alias("token_ids"))
    )
    return pack_blocks_across_rows(
        encoded_df, "token_ids", [order_by], ["split"], block_size
    )


def corpus_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned agreement texts with their split and word and block counts."""
    files = get_delivered_files(load(spark, data_dir, "landed_payloads"), "agreement")
    return clean_files(files).drop("file_name")


def corpus_subword_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation corpora as blocks of 128 subword IDs."""
    return build_subword_blocks(corpus_prepare(spark, data_dir), "payload_id")


def document_token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into consecutive 128-word blocks, dropping any final partial block."""
    documents = load(spark, data_dir, "documents")
    return pack_blocks_per_row(documents, "doc_id", words(col("text")), BLOCK_SIZE)


def run_corpus_prepare(
    spark: SparkSession, *, texts: str, output: str, block_size: int = BLOCK_SIZE
) -> None:
    """Clean a directory of text files and write the ``train`` and ``validation`` directories.

    Also publishes the ``texts`` table and the ``block_counts`` report.
    """
    with publish(spark, output) as release:
        cleaned_df = release.table(
            "texts", clean_files(read_whole_text_files(spark, texts), block_size)
        )
        for split in SPLITS:
            split_df = cleaned_df.filter(col("split") == split)
            split_df.select("clean_text").write.text(release.path(split))
        block_counts = cleaned_df.groupBy("split").agg(
            F.sum("block_count").alias("block_count")
        )
        release.csv("block_counts", block_counts)


def run_corpus_subword_blocks(
    spark: SparkSession,
    *,
    texts: str,
    output: str,
    vocabulary: str | None = None,
    block_size: int = BLOCK_SIZE,
) -> None:
    """Clean and tokenize a directory of text files, and publish the ``blocks`` table."""
    cleaned_df = clean_files(read_whole_text_files(spark, texts))
    with publish(spark, output) as release:
        release.table(
            "blocks",
            build_subword_blocks(cleaned_df, "file_name", vocabulary, block_size),
        )
