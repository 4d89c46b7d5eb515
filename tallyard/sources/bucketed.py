"""Parquet tables bucketed by a key, so that downstream joins can avoid shuffling them.

Spark keeps bucketing metadata only in its catalog. This module stores it in a marker file in the
table directory instead, so any session can use it, with or without a metastore. Other readers see
plain Parquet.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources import folders

_BUCKET_MARKER_PATTERN = re.compile(r"_BUCKETS-([0-9]+)-(\w+)")


class BucketedTable(NamedTuple):
    """A stored table's ``rows`` and its number of ``buckets`` (None if it is not bucketed)."""

    rows: DataFrame
    buckets: int | None


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Dropping it does not affect the data files or existing DataFrames.
    """
    table_name = f"tallyard_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_bucketed(spark: SparkSession, path: str, schema: str) -> BucketedTable:
    """Read a Parquet table, registering its bucket spec with Spark if it has one."""
    for marker in filter(
        None,
        map(_BUCKET_MARKER_PATTERN.fullmatch, folders.list_child_names(spark, path)),
    ):
        (num_buckets, key), location = marker.groups(), folders.qualify_path(
            spark, path
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{escaped_location}'"""
            )
            return BucketedTable(spark.table(table_name), int(num_buckets))
    return BucketedTable(spark.read.schema(schema).parquet(path), None)


def write_bucketed(
    df: DataFrame, path: str, key: str, num_buckets: int
) -> BucketedTable:
    """Write a new table with one sorted file per bucket and return the stored table.

    Each bucket is written and read by a single task, so use a nearly unique key to avoid skew.
    """
    spark = df.sparkSession
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    with _temporary_table_name(spark) as table_name:
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            table_name, "parquet", path=folders.qualify_path(spark, path)
        )
    if any(file.endswith(".parquet") for file in folders.list_child_names(spark, path)):
        folders.create_marker(spark, path, f"_BUCKETS-{num_buckets}-{key}")
    else:
        # Empty buckets produce no files, so write one that lets plain readers infer the schema.
        df.limit(0).write.parquet(path, mode="append")
    return read_bucketed(spark, path, df.schema.toNullable().toDDL())
