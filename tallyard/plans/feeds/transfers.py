"""Transfer whole tables between a database, CSV files and Parquet files."""

from pyspark.sql import SparkSession

from tallyard.operators.columns import snake_case
from tallyard.sources.csv_inference import read_inferred
from tallyard.sources.database import (
    DEFAULT_CONNECTIONS,
    append_rows,
    read_query,
    replace_table,
)
from tallyard.sources.releases import publish


def run_csv_file_load(
    spark: SparkSession,
    *,
    files: str,
    output: str,
    separator: str = ",",
    encoding: str = "UTF-8",
    multiline: bool = False,
    tolerance: float = 0.0,
) -> None:
    """Load CSV files with headers into one table, inferring the schema.

    Publishes the ``rows`` table and the ``columns``, ``quarantined_records`` and ``unfit_cells``
    reports. ``tolerance`` is the maximum fraction of a column's values that may fail to parse as
    its inferred type. With ``multiline``, quoted fields may contain line breaks.
    """
    dialect = {"separator": separator, "encoding": encoding, "multiline": multiline}
    read_result = read_inferred(spark, files, **dialect, tolerance=tolerance)
    with publish(spark, output) as release:
        release.table("rows", read_result.rows)
        release.csv("columns", read_result.columns)
        release.rejects(read_result)


def run_database_extract(
    spark: SparkSession,
    *,
    jdbc_url: str,
    query: str,
    output: str,
    split_by: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> None:
    """Publish a query result as the ``extract`` table, range-partitioning the read on ``split_by``."""
    rows = read_query(
        spark, jdbc_url, query, split_by=split_by, connections=connections
    )
    with publish(spark, output) as release:
        release.table("extract", rows.toDF(*map(snake_case, rows.columns)))


def run_database_replace(
    spark: SparkSession, *, rows: str, jdbc_url: str, table: str
) -> None:
    """Overwrite a database table with rows from Parquet files in a single transaction."""
    replace_table(spark.read.parquet(rows), jdbc_url, table)


def run_database_append(
    spark: SparkSession, *, rows: str, jdbc_url: str, table: str
) -> None:
    """Append rows from Parquet files to a database table in a single transaction."""
    append_rows(spark.read.parquet(rows), jdbc_url, table)
