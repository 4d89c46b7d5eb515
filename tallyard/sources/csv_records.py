"""Parse CSV files into records and cells, detecting malformed records that would misalign columns.

Spark's CSV reader accepts unclosed quotes, cannot distinguish records with too few cells from
those with too many, and reads each file in a single task in multiline mode. This module instead
reads files as text lines, which can be split across tasks, and validates each record with column
expressions.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    decode,
    explode,
    expr,
    get,
    greatest,
    inline,
    is_valid_utf8,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyard.functions.evaluation import evaluate_once
from tallyard.functions.text import full_match
from tallyard.operators.columns import MissingColumnsError, snake_case_column
from tallyard.operators.joins import Lookup, lookup_join
from tallyard.sources.delimited import split_cells
from tallyard.sources.scratch import materialize, materialize_with_metrics

STATUS_LOADED = "loaded"
# A quote not closed within this many lines is treated as unclosed, which bounds the record size.
MAX_RECORD_LINES = 10_000

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def _line_patterns(separator: str) -> tuple[str, str, str]:
    """Return regexes for a multiline record's first line, its last line and the full record."""
    escaped_sep = re.escape(separator)
    cell = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^{escaped_sep}\n]*+)'
    remaining_cells = rf"(?:{escaped_sep}{cell})*+\r?"
    return (
        f'(?:{cell}{escaped_sep})*+"{_QUOTED_CONTENT_PATTERN}',
        f'{_QUOTED_CONTENT_PATTERN}"{remaining_cells}',
        cell + remaining_cells,
    )


def _has_open_quote(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2 == 1


def _read_lines(
    spark: SparkSession, path: str, encoding: str, line_sep: str | None
) -> DataFrame:
    """Read lines with their ``file``, ``block`` offset and in-block sequence number ``place``."""
    if "\n".encode(encoding) != b"\n":
        raise ValueError(
            f"Files in {encoding} cannot be split into lines; convert them to UTF-8"
        )
    is_utf8 = encoding.upper() == "UTF-8"
    text = col("value") if is_utf8 else decode(col("value").cast("binary"), encoding)
    return spark.read.text(path, lineSep=line_sep).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        text.alias("text"),
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line_no`` and partition each file into roughly one ``section`` per block.

    A line with an unbalanced quote that cannot end a record is never part of an earlier record.
    Sections start at such lines, so each section can be parsed independently.
    """
    section_boundary = when(col("is_odd") & ~col("may_end"), col("place"))
    blocks_df = lines.groupBy("file", "block").agg(
        F.min("place").alias("first"),
        count("*").alias("lines"),
        F.min(section_boundary).alias("cut"),
    )
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = blocks_df.select(
        "file",
        "block",
        "cut",
        (zeroifnull(F.sum("lines").over(preceding_blocks)) - col("first")).alias(
            "shift"
        ),
        F.max(when(isnotnull("cut"), col("block")))
        .over(preceding_blocks)
        .alias("earlier"),
    )
    return lookup_join(lines, blocks_df, ["file", "block"]).selectExpr(
        *lines.columns,
        "place + shift AS line_no",
        "if(place >= cut, block, earlier) AS section",
    )


def _find_multiline_record_lines(numbered_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the record's starting line number, ``first_line``.

    A multiline record spans from one line with an unbalanced quote to the next. If several such
    lines in a row could each start or end a record, they are paired greedily in file order.
    """
    window = Window.partitionBy("file", "section").orderBy("line_no")
    candidate_start = lag(when(col("may_begin"), col("line_no"))).over(window)
    unbalanced_df = numbered_df.filter("is_odd").withColumns(
        {"odd_no": row_number().over(window), "first_line": candidate_start}
    )
    can_close = col("may_end") & (col("line_no") - col("first_line") < MAX_RECORD_LINES)
    run_start = F.max(when(can_close, None).otherwise(col("odd_no"))).over(window)
    end_lines_df = unbalanced_df.withColumn(
        "ends", (col("odd_no") - run_start) % 2 == 1
    ).filter("ends")
    line_numbers = explode(sequence("first_line", "line_no")).alias("line_no")
    return end_lines_df.select("file", "first_line", line_numbers)


def _merge_multiline_records(lines: DataFrame, separator: str) -> DataFrame:
    """Merge lines that form a well-formed multiline record, leaving all other lines unchanged."""
    text, is_odd = col("text"), col("is_odd")
    start_pattern, end_pattern, record_pattern = _line_patterns(separator)
    flagged_df = lines.withColumn("is_odd", _has_open_quote(text)).select(
        "*",
        (is_odd & full_match(text, start_pattern)).alias("may_begin"),
        (is_odd & full_match(text, end_pattern)).alias("may_end"),
    )
    flagged_df, metrics = materialize_with_metrics(
        flagged_df, beginnings=count_if("may_begin")
    )
    if not metrics["beginnings"]:
        return flagged_df.select(lines.columns)

    numbered_df = _with_line_numbers(flagged_df)
    joined_df = lookup_join(
        numbered_df,
        _find_multiline_record_lines(numbered_df),
        ["file", "line_no"],
        "left",
    )
    parts = sort_array(collect_list(struct("block", "place", "text"))).alias("parts")
    multiline_df = (
        joined_df.dropna(subset="first_line").groupBy("file", "first_line").agg(parts)
    )
    merged_text = array_join("parts.text", "\n")
    merged_record = array(col("parts")[0].withField("text", merged_text))
    records = inline(
        when(full_match(merged_text, record_pattern), merged_record).otherwise(
            col("parts")
        )
    )
    single_line_df = joined_df.filter(isnull("first_line")).select(lines.columns)
    return materialize(single_line_df.union(multiline_df.select("file", records)))


def _parse_cell(cell: Column) -> Column:
    """Unquote a cell. An empty cell becomes null; a quoted empty cell becomes an empty string."""
    is_quoted = cell.startswith('"') & full_match(cell, f'"{_QUOTED_CONTENT_PATTERN}"')
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).when(cell != "", cell)


class CsvScan:
    """A scan over the CSV files at a path, where each file has its own header."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        encoding: str,
        multiline: bool,
        separator: str = ",",
    ):
        if len(separator) != 1 or separator in '"\r\n':
            raise ValueError(f"{separator!r} cannot separate cells")
        if multiline:
            # A carriage return inside a cell is data, so strip it only at the end of a record.
            merged_df = _merge_multiline_records(
                _read_lines(spark, path, encoding, "\n"), separator
            )
            strip_cr_sql = (
                "if(endswith(text, '\r'), left(text, length(text) - 1), text)"
            )
            records_df = merged_df.withColumn("text", expr(strip_cr_sql))
        else:
            records_df = _read_lines(spark, path, encoding, None)
        self._records = records_df.filter(btrim("text", lit(" \t")) != "")
        self._separator = separator

    def headers(self) -> DataFrame:
        """Return each file's raw ``header`` and its unique snake_case column names, ``headings``.

        Empty names become ``unnamed``. Empty and duplicate names are suffixed with their position,
        e.g. ``cost__4``.
        """

        def make_unique(name: Column, index: Column) -> Column:
            is_first = array_position("names", name) == index + 1
            suffixed_name = concat_ws("__", coalesce(name, lit("unnamed")), index + 1)
            return when(is_first, name).otherwise(suffixed_name)

        cells = split_cells(col("header"), self._separator)
        names = transform(
            cells, lambda cell: nullif(snake_case_column(_parse_cell(cell)), lit(""))
        )
        return (
            self._records.filter(col("block") == 0)
            .groupBy("file")
            .agg(min_by("text", "place").alias("header"))
            .withColumn("names", evaluate_once(names))
            .withColumn("headings", evaluate_once(transform("names", make_unique)))
            .drop("names")
        )

    def _layouts(self, columns: Sequence[str | int], optional: Sequence[str]) -> Lookup:
        """Build a lookup of each file's ``header``, ``width`` and ``positions`` of ``columns``."""

        def resolve_position(column: str | int) -> Column:
            return (
                lit(column)
                if isinstance(column, int)
                else array_position("headings", column)
            )

        headers_df = (
            self.headers()
            .withColumn(
                "positions", array(*map(resolve_position, columns)).cast("array<int>")
            )
            .withColumn("width", greatest(size("headings"), array_max("positions")))
        )
        min_positions = array(
            *[F.min(col("positions")[i]) for i in range(len(columns))]
        )
        bare_cr_file = F.max(when(col("header").rlike(r"\r(?!\n)"), col("file")))
        layouts = Lookup(
            headers_df.drop("headings"), least=min_positions, unsplit=bare_cr_file
        )
        if file := layouts.measured["unsplit"]:
            raise ValueError(
                f"Lines must end in a line feed if cells may span them: {file}"
            )
        unresolved = [
            column
            for column, position in zip(columns, layouts.measured["least"])
            if not position
        ]
        if missing := [
            column
            for column in unresolved
            if isinstance(column, str) and column not in optional
        ]:
            raise MissingColumnsError(missing)
        return layouts

    def _judged(self, layouts: Lookup) -> DataFrame:
        """Return non-header records with their file layout, ``cells`` and validation ``status``."""
        text = col("text")
        status = (
            when(_has_open_quote(text), "open_quote")
            .when(size("cells") > zeroifnull("width"), "too_many_cells")
            .when(~is_valid_utf8(text), "bad_encoding")
            .otherwise(STATUS_LOADED)
        )
        return (
            layouts.join_to(self._records, ["file"], "left")
            .filter(~text.eqNullSafe(col("header")))
            .withColumn("cells", evaluate_once(split_cells(text, self._separator)))
            .withColumn("status", status)
        )

    def cells(
        self, columns: Mapping[str, str | int], optional: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per record with ``columns`` as strings. See :func:`read_cells`."""
        is_loaded = col("status") == STATUS_LOADED
        cells = [
            _parse_cell(when(is_loaded, get("cells", col("positions")[i] - 1))).alias(
                name
            )
            for i, name in enumerate(columns)
        ]
        return self._judged(self._layouts(list(columns.values()), optional)).select(
            *cells,
            "file",
            struct("file", "block", "place").alias("line_order"),
            "status",
            when(~is_loaded, make_valid_utf8("text")).alias("raw_record"),
        )

    def all_cells(self, headers_df: DataFrame) -> DataFrame:
        """Unpivot the well-formed records into one (``column_name``, ``text``) row per cell."""
        valid_df = loaded(
            self._judged(Lookup(headers_df.withColumn("width", size("headings"))))
        )
        exploded_df = valid_df.select(inline(arrays_zip("headings", "cells")))
        return exploded_df.select("headings", _parse_cell(col("cells"))).toDF(
            "column_name", "text"
        )


def read_cells(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str | int],
    *,
    optional: Sequence[str] = (),
    encoding: str = "UTF-8",
    multiline: bool = False,
) -> DataFrame:
    """Return one row per record with ``columns`` as strings, selected by header name or position.

    Header names are compared in snake_case, and their order may differ between files. A column
    missing from any file raises ``MissingColumnsError`` unless it is ``optional``. Positions are
    1-based. Blank lines and repeated headers are skipped, and short records are padded with nulls.

    Each row also has its ``file``, a ``line_order`` that sorts by file and line, and a ``status``:
    the first that applies of ``open_quote`` (an odd number of quotes), ``too_many_cells`` (even if
    the extra cells are empty) and ``bad_encoding``, otherwise ``loaded``. Only loaded records have
    cell values, and only malformed records keep their text in ``raw_record``.

    With ``multiline``, quoted cells may contain line breaks, and a quote that is never properly
    closed invalidates only its own line. In both modes, large files are split across tasks.
    """
    return CsvScan(spark, path, encoding, multiline).cells(columns, optional)


def loaded(records_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`read_cells` to well-formed records."""
    return records_df.filter(col("status") == STATUS_LOADED).drop(
        "status", "raw_record"
    )


def quarantined(records_df: DataFrame) -> DataFrame:
    """Return the ``file``, raw ``text`` and rejection ``reason`` of each malformed record."""
    malformed_df = records_df.filter(col("status") != STATUS_LOADED)
    return malformed_df.selectExpr("file", "raw_record AS text", "status AS reason")
