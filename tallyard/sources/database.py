"""Read and write database tables over JDBC.

``options`` are Spark's JDBC options, such as ``user``, ``password`` or ``numPartitions``.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tallyard.sources.scratch import materialize_with_count

DEFAULT_VARCHAR_LENGTH = 255
NO_VALUE = "No Value"
DEFAULT_CONNECTIONS = 8


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    split_by: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
    **options: str,
) -> DataFrame:
    """Read a query result, in parallel if ``split_by`` names an integer partition column."""
    subquery = f"({query}) source_query"
    if split_by is not None:
        bounds_query = f"SELECT MIN({split_by}) AS low_key, MAX({split_by}) AS high_key FROM {subquery}"
        lower_bound, upper_bound = spark.read.jdbc(
            url, f"({bounds_query}) extremes", properties=options
        ).first()
        if lower_bound is not None:
            return spark.read.jdbc(
                url,
                subquery,
                split_by,
                lower_bound,
                upper_bound,
                connections,
                None,
                options,
            )
    return spark.read.jdbc(url, subquery, properties=options)


def _build_writer(df: DataFrame, widths: Mapping[str, int] | None):
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    column_types = ", ".join(
        f"`{name}` VARCHAR({(widths or {}).get(name, DEFAULT_VARCHAR_LENGTH)})"
        for name in string_cols
    )
    return (
        df.write.option("createTableColumnTypes", column_types)
        if column_types
        else df.write
    )


@contextmanager
def _transaction(spark: SparkSession, url: str, options: Mapping[str, str]) -> Iterator:
    properties = spark._jvm.java.util.Properties()
    for name, value in options.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, properties)
    try:
        connection.setAutoCommit(False)
        yield connection.createStatement()
        connection.commit()
    finally:
        connection.rollback()
        connection.close()


def _load_via_staging(
    df: DataFrame,
    url: str,
    table: str,
    widths: Mapping[str, int] | None,
    options: Mapping[str, str],
    *,
    replace: bool,
) -> None:
    """Load a new staging table in parallel, then copy its rows to the target in one transaction.

    A task retried after committing writes duplicate rows to the staging table. The row count check
    detects this and rolls back, leaving the target unchanged.
    """
    spark = df.sparkSession
    staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
    # Materialize first: the JDBC writer reports no row count, and would limit upstream
    # parallelism to its number of connections.
    df, expected_count = materialize_with_count(df)
    _build_writer(df.limit(0), widths).jdbc(url, table, "ignore", options)
    _build_writer(df.limit(0), widths).jdbc(url, staging_table, "error", options)
    try:
        df.write.option("numPartitions", DEFAULT_CONNECTIONS).jdbc(
            url, staging_table, "append", options
        )
        with _transaction(spark, url, options) as statement:
            if replace:
                statement.executeLargeUpdate(f"DELETE FROM {table}")
            inserted_count = statement.executeLargeUpdate(
                f"INSERT INTO {table} SELECT * FROM {staging_table}"
            )
            if inserted_count != expected_count:
                raise RuntimeError(
                    f"Staged {inserted_count} rows for {table}, expected {expected_count}"
                )
    finally:
        with _transaction(spark, url, options) as statement:
            statement.execute(f"DROP TABLE {staging_table}")


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    *,
    widths: Mapping[str, int] | None = None,
    **options: str,
) -> None:
    """Atomically replace a table's rows. ``widths`` sets VARCHAR lengths if the table is new."""
    _load_via_staging(df, url, table, widths, options, replace=True)


def append_rows(
    df: DataFrame,
    url: str,
    table: str,
    *,
    widths: Mapping[str, int] | None = None,
    **options: str,
) -> None:
    """Atomically append rows, creating the table if needed. Null strings become ``No Value``."""
    _load_via_staging(df.fillna(NO_VALUE), url, table, widths, options, replace=False)
