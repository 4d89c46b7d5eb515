"""Parsers for CSV and TSV files in which each file has its own header.

Input is either a text column or a folder of files. Cells may be quoted but cannot span lines.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from tallyard.functions.evaluation import evaluate_once
from tallyard.operators.columns import MissingColumnsError
from tallyard.operators.joins import Lookup
from tallyard.operators.keyed import latest_per_key

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_LAYOUT_COLUMNS = ["is_tsv", "width", "positions"]


def split_cells(line: Column, separator: str) -> Column:
    """Split a line on separators outside quoted cells, preserving the quotes."""
    separator_pattern = re.escape(separator)
    cell_pattern = (
        f"({_QUOTED_CELL_PATTERN}|[^{separator_pattern}]*+){separator_pattern}"
    )
    return when(
        line.contains('"'),
        regexp_extract_all(concat(line, lit(separator)), lit(cell_pattern)),
    ).otherwise(split(line, separator_pattern))


def _split_line(line: Column) -> Column:
    return when(col("is_tsv"), split_cells(line, "\t")).otherwise(
        split_cells(line, ",")
    )


def _unquote_cell(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (length(cell) > 1)
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(~cell.isin("", '""'), when(is_quoted, unquoted).otherwise(cell))


def _with_header_layout(
    files: DataFrame,
    first_line: Column,
    is_tsv: Column,
    required_columns: Sequence[str],
) -> DataFrame:
    """Add the header (spaces removed), its width, required column positions and missing columns."""
    header = transform(_split_line(replace(first_line, lit(" "))), _unquote_cell)
    header_df = files.withColumn("is_tsv", is_tsv).withColumn(
        "header", evaluate_once(header)
    )
    positions = [
        array_position("header", name).cast("int") for name in required_columns
    ]
    return header_df.withColumns(
        {
            "width": size("header"),
            "positions": array(*positions),
            "missing": array_except(lit(list(required_columns)), "header"),
        }
    )


def _parse_cells(
    lines: DataFrame,
    passthrough_columns: Sequence[str],
    required_columns: Sequence[str],
) -> DataFrame:
    split_df = lines.filter("line <> ''").withColumn(
        "cells", evaluate_once(_split_line(col("line")))
    )
    cells = [
        try_element_at("cells", col("positions")[i])
        for i in range(len(required_columns))
    ]
    return split_df.withColumns(dict(zip(required_columns, cells))).select(
        *passthrough_columns,
        "line",
        (size("cells") > col("width")).alias("has_extra_cells"),
        *[_unquote_cell(col(name)).alias(name) for name in required_columns],
    )


def parse_header(files: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Add each file's ``header`` (spaces removed) and its ``missing`` required columns.

    ``files`` must have ``body`` and ``file_name`` columns. Names ending in ``.tsv`` are read as TSV.
    """
    first_line = coalesce(split("body", r"\r?\n", 2)[0], lit(""))
    return _with_header_layout(
        files, first_line, col("file_name").endswith(".tsv"), required_columns
    )


def read_lines(files: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Parse the non-empty data lines of every file that has all ``required_columns``.

    Each row has the file's columns except ``body``, plus ``line_no``, ``line``, ``has_extra_cells``
    and the required columns as strings. Missing and empty cells are null.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    lines = (
        parse_header(files, required_columns)
        .filter(size("missing") == 0)
        .select(
            *passthrough_columns,
            *_LAYOUT_COLUMNS,
            posexplode(split("body", r"\r?\n")).alias("pos", "line"),
        )
        .filter(col("pos") > 0)
        .withColumn("line_no", col("pos") + 1)
    )
    return _parse_cells(lines, [*passthrough_columns, "line_no"], required_columns)


def read_unpivoted_cells(files: DataFrame) -> DataFrame:
    """Unpivot each file's data lines into one ``column_name`` and ``text`` row per cell.

    Empty lines, lines with extra cells and unnamed columns are skipped.
    """
    lines = parse_header(files, []).select(
        "is_tsv", "header", posexplode(split("body", r"\r?\n")).alias("pos", "line")
    )
    return (
        lines.filter("pos > 0 AND line <> ''")
        .withColumn("cells", evaluate_once(_split_line(col("line"))))
        .filter(size("cells") <= size("header"))
        .select(inline(arrays_zip("header", "cells")))
        .select(
            col("header").alias("column_name"),
            _unquote_cell(col("cells")).alias("text"),
        )
        .dropna(subset="column_name")
    )


def read_delimited_folder(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`read_lines`, for files of any number and size at ``path``; adds a ``file`` column.

    A file is read as TSV if its header contains a tab. Raises ``MissingColumnsError`` if any file
    lacks a required column.
    """
    raw_df = spark.read.text(path)
    file_path = col("_metadata.file_path").alias("file")
    # IDs increase with line order within a file block, so the header has the highest negated ID.
    reverse_line_order = (-monotonically_increasing_id()).alias("earliness")
    first_blocks = raw_df.filter(col("_metadata.file_block_start") == 0)
    header_candidates = first_blocks.select(
        file_path, col("value").alias("first_line"), reverse_line_order
    )
    headers = latest_per_key(header_candidates, ["file"], ["earliness"])
    first_line = col("first_line")
    headers = _with_header_layout(
        headers, first_line, first_line.contains("\t"), required_columns
    )
    missing_columns = F.max(array_join("missing", " "))
    layouts = Lookup(
        headers.select("file", "first_line", "missing", *_LAYOUT_COLUMNS),
        gaps=missing_columns,
    )
    if layouts.is_empty:
        raise FileNotFoundError(f"{path} holds no file with a header")
    if layouts.measured["gaps"]:
        raise MissingColumnsError(layouts.measured["gaps"].split())
    lines = layouts.join_to(
        raw_df.select(file_path, col("value").alias("line")), ["file"]
    )
    return _parse_cells(lines.filter("line <> first_line"), ["file"], required_columns)
