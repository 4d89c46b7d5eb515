"""Helpers for building small tables and comparing results."""

import contextlib
import io
import json
import math
import re
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.expected_sql import load_expected_sql
from tallyard.sources.releases import get_current_path
from tallyard.sources.tables import SCHEMAS


def make_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null.

    ``schema`` is a DDL string or the name of a table in ``SCHEMAS``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_table(data_dir: Path, table: str, rows: Iterable, part: int = 0) -> str:
    """Write one Parquet part file to ``<data_dir>/<table>.parquet`` and return the table path."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path / f"part-{part}.parquet")
    return str(path)


def payload(payload_id: int, feed: str, body: dict | str | None, **columns) -> dict:
    """Build a raw payload row for a successful fetch; higher IDs get later fetch timestamps."""
    return {
        "payload_id": payload_id,
        "feed": feed,
        "fetched_ts": datetime(2019, 9, 1) + timedelta(minutes=payload_id),
        "status_code": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | columns


def read_stored_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_published_csv(
    spark: SparkSession, output: Path, name: str, separator: str = ","
) -> DataFrame:
    path = get_current_path(spark, str(output), name)
    return spark.read.csv(path, header=True, sep=separator, escape='"', multiLine=True)


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no cross join, row-at-a-time Python UDF or unpartitioned window."""
    plan = get_query_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    ), plan


def run_sql(query: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(query)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative ``tolerance``."""
    if isinstance(actual, DataFrame):
        assert_scalable(actual)
        actual = actual.collect()
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
        assert rows_match, f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_statement(
    actual: DataFrame, query: str, data_dir: str | Path
) -> None:
    expected = run_sql(query, data_dir)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str | Path) -> None:
    assert_matches_statement(actual, load_expected_sql(name), data_dir)
