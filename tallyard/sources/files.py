"""Readers and writers for delimited and plain text files. Writers never overwrite a folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    inline,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tallyard.operators.columns import conform_to_schema
from tallyard.sources import folders
from tallyard.sources.csv_records import loaded, quarantined, read_cells

# Escape quotes by doubling them, and preserve whitespace in cells.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_ESCAPED_TSV_OPTIONS = {
    "header": True,
    "sep": "\t",
    "quote": "",
    # The writer quotes lines that start with the comment character. NUL is escaped, so none do.
    "comment": "\0",
    "nullValue": r"\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ESCAPE_SEQUENCES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}


@dataclass(frozen=True)
class TypedLines:
    """Parsed ``lines`` with typed columns, the source ``file`` and cast failures (``unfit_cells``)."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Return only the typed columns; values that failed to cast are null."""
        return self.lines.drop("file", "unfit_cells")

    @property
    def unfit_cells(self) -> DataFrame:
        """Return the ``file``, ``column`` and ``text`` of every cell that failed to cast."""
        return self.lines.select("file", inline("unfit_cells"))


@dataclass(frozen=True)
class CsvRecords(TypedLines):
    """The well-formed ``lines``, plus all ``records`` with their ``status`` and ``raw_record``."""

    records: DataFrame

    @property
    def quarantined(self) -> DataFrame:
        """Return the ``file``, ``text`` and ``reason`` of every quarantined record."""
        return quarantined(self.records)


def _file() -> Column:
    return col("_metadata.file_path").alias("file")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    encoding: str = "UTF-8",
    multiline: bool = False,
    optional: tuple[str, ...] = (),
) -> CsvRecords:
    """Read CSV files, matching ``schema`` columns by header name. See :func:`read_cells`."""
    columns = {name: name for name in StructType.fromDDL(schema).names}
    options = {"optional": optional, "encoding": encoding, "multiline": multiline}
    cells = read_cells(spark, path, columns, **options)
    records = conform_to_schema(cells, schema, keep=["file", "status", "raw_record"])
    return CsvRecords(loaded(records), records)


def write_csv(
    df: DataFrame, path: str, *, separator: str = ",", encoding: str = "UTF-8"
) -> None:
    """Write CSV files with a header, in a format that round-trips through :func:`read_csv`."""
    df.write.options(**_CSV_OPTIONS, header=True, sep=separator, encoding=encoding).csv(
        path
    )


def _escape(text: Column) -> Column:
    for character, sequence in {"\\": "\\\\", **_ESCAPE_SEQUENCES}.items():
        text = replace(text, lit(character), lit(sequence))
    return text


def _unescape(cell: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, sequence in _ESCAPE_SEQUENCES.items():
            segment = replace(segment, lit(sequence), lit(character))
        return segment

    # Split on escaped backslashes first, so a literal backslash before "t" is not read as a tab.
    text = array_join(transform(split(cell, r"\\\\"), unescape_segment), "\\")
    return when(cell != _ESCAPED_TSV_OPTIONS["nullValue"], text)


def write_escaped_tsv(df: DataFrame, path: str) -> None:
    r"""Write TSV for database bulk loaders: no quoting, ``\t``-style escapes and ``\N`` for null."""
    cells = [_escape(df[name].cast("string")).alias(name) for name in df.columns]
    df.select(*cells).write.options(**_ESCAPED_TSV_OPTIONS).csv(path)


def read_escaped_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_escaped_tsv`, distinguishing nulls from empty strings."""
    lines = spark.read.text(path).filter(col("value") != "\t".join(schema.names))
    cells = lines.select(transform(split("value", "\t"), _unescape).alias("cells"))
    typed_columns = [
        col("cells")[i].cast(field.dataType) for i, field in enumerate(schema)
    ]
    return cells.select(*typed_columns).toDF(*schema.names)


def read_id_lines(spark: SparkSession, path: str, column: str) -> TypedLines:
    """Read one integer ID per line, trimming whitespace and skipping blank lines."""
    trimmed = regexp_replace("value", r"(?U)\A\s+|\s+\z", "").alias(column)
    lines = spark.read.text(path).select(trimmed, _file()).filter(col(column) != "")
    return TypedLines(conform_to_schema(lines, f"{column} bigint", keep=["file"]))


def read_whole_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into one row per file, with its relative ``file_name`` and ``body``."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    # Plus signs are literal in URI paths, so escape them or url_decode would turn them into spaces.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    relative_path = substr(path, lit(len(folders.qualify_path(spark, folder)) + 2))
    return files.select(relative_path.alias("file_name"), col("value").alias("body"))
