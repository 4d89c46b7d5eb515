"""Corpus table schemas, and helpers for keying and joining rows without shuffling their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, md5, unhex

from tallyard.operators.joins import Lookup
from tallyard.sources import tables

SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "documents": tables.SCHEMAS["documents"],
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
TEXT_BROADCAST_BYTES = 64 * 2**20


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        tables.get_table_path(data_dir, table)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Return a non-null 128-bit hash of a row's ``doc_id`` and ``text``."""
    id_and_text = concat(
        coalesce(col("doc_id").cast("string"), lit("")), lit(":"), text_or_empty()
    )
    return unhex(md5(id_and_text)).alias("row_key")


class TextLookup(Lookup):
    """A lookup table for joins against rows that contain full document text.

    Shuffling text is far more expensive than an ordinary join, so the table is broadcast up to a
    measured size of ``TEXT_BROADCAST_BYTES``, even if the session's broadcast threshold is lower.
    """

    @property
    def is_small(self) -> bool:
        return super().is_small or self.measured["size"] <= TEXT_BROADCAST_BYTES
