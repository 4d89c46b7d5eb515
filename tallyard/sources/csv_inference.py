"""Read CSV files with schema inference.

Spark's built-in inference applies one file's header to all files, and a single record with
misaligned cells can widen a whole column to string. This module matches columns by header name
and infers types from well-formed records only.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from tallyard.operators.type_inference import cast_cell, infer_types, is_missing
from tallyard.sources.csv_records import CsvScan, loaded
from tallyard.sources.files import CsvRecords
from tallyard.sources.scratch import materialize, materialize_with_count

# Exceeding this limit indicates headerless files, each of which would add its own columns.
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class InferredRecords(CsvRecords):
    """CSV records with their column ``names`` and one row of metadata per column in ``columns``.

    The names are applied only in ``rows``, so a CSV column called ``file`` or ``status`` does not
    collide with the internal columns.
    """

    columns: DataFrame
    names: list[str]

    @property
    def rows(self) -> DataFrame:
        """Return the typed rows with their header names. Values that failed to cast are null."""
        return super().rows.toDF(*self.names)


def _columns(scan: CsvScan, tolerance: float) -> DataFrame:
    """Return each column's minimum ``position``, number of ``files``, inferred type and counts."""
    headers_df = materialize(scan.headers())
    columns_df = (
        headers_df.select(posexplode("headings").alias("pos", "column_name"))
        .groupBy("column_name")
        .agg((F.min("pos") + 1).alias("position"), count("*").alias("files"))
    )
    types_df = infer_types(scan.all_cells(headers_df), ["column_name"], tolerance)
    return (
        columns_df.join(types_df, "column_name", "left")
        .fillna("string", "data_type")
        .fillna(0)
    )


def _describe_invalid_cell(text: Column, column_name: str, data_type: str) -> Column:
    cell = struct(lit(column_name).alias("column"), text.alias("text"))
    return when(cast_cell(text, data_type).isNull() & ~is_missing(text), cell)


def read_inferred(
    spark: SparkSession,
    path: str,
    *,
    separator: str = ",",
    encoding: str = "UTF-8",
    multiline: bool = False,
    tolerance: float = 0.0,
) -> InferredRecords:
    """Read all CSV columns, using the types that :func:`infer_types` infers from all values.

    Columns are named by :meth:`CsvScan.headers` and ordered by minimum position, then by name. A
    column missing from a file is null in that file's rows. Malformed records are quarantined as in
    :func:`read_cells`. The files are scanned eagerly to infer types, and again to load the rows.
    """
    scan = CsvScan(spark, path, encoding, multiline, separator)
    columns_df, num_columns = materialize_with_count(_columns(scan, tolerance))
    if not 0 < num_columns <= MAX_COLUMNS:
        raise ValueError(
            f"Expected 1 to {MAX_COLUMNS} headings at {path}, but found {num_columns}"
        )
    column_specs = sorted(
        columns_df.select("position", "column_name", "data_type").collect()
    )
    specs_by_alias = {f"cell_{index}": spec for index, spec in enumerate(column_specs)}
    names_by_alias = {alias: spec.column_name for alias, spec in specs_by_alias.items()}
    names = list(names_by_alias.values())

    typed_cols = [
        cast_cell(col(alias), spec.data_type).alias(alias)
        for alias, spec in specs_by_alias.items()
    ]
    cast_errors = [
        _describe_invalid_cell(col(alias), spec.column_name, spec.data_type)
        for alias, spec in specs_by_alias.items()
    ]
    invalid_cells = array_compact(array(*cast_errors)).alias("unfit_cells")
    raw_df = scan.cells(names_by_alias, optional=names)
    typed_df = raw_df.select(*typed_cols, "file", "status", "raw_record", invalid_cells)
    return InferredRecords(loaded(typed_df), typed_df, columns_df, names)
