"""Load revenue reports into typed tables from on-disk exports or delivered files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size, when
from pyspark.sql.types import StructType

from tallyard.functions.dates import report_date
from tallyard.functions.text import cast_if_matches
from tallyard.operators.columns import conform_to_schema
from tallyard.operators.keyed import anti_join_by_key
from tallyard.operators.type_inference import infer_types
from tallyard.sources import delimited
from tallyard.sources.files import TypedLines
from tallyard.sources.releases import read_appended_table, publish
from tallyard.sources.replies import get_delivered_files
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import SCHEMAS, load, read_table

# Maps revenue report headers to revenue_lines columns.
COLUMN_BY_HEADER = {
    "GB_GC_CN": "gb_gc_cn",
    "GEO_LEVEL_2": "geo_level_2",
    "BUSINESS_UNIT": "business_unit",
    "UT_10": "ut_10",
    "YEAR": "rev_year",
    "MONTH": "rev_month",
    "REVENUE": "revenue",
}
# Maximum fraction of invalid values tolerated when inferring a column's type in delivered files.
MAX_INVALID_FRACTION = 0.05


def read_reports(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_BY_HEADER.values()),
) -> tuple[TypedLines, DataFrame]:
    """Read exported reports as ``columns`` of ``revenue_lines``; return typed and malformed lines.

    Files may be comma- or tab-separated and may differ in column order; spaces in headers are
    ignored. A line is malformed if it has more cells than its header, even if they are empty.
    """
    headers = [
        header for header, column in COLUMN_BY_HEADER.items() if column in columns
    ]
    lines = delimited.read_delimited_folder(spark, path, headers).withColumnsRenamed(
        COLUMN_BY_HEADER
    )
    lines = materialize(
        lines.withColumn("line", when(col("has_extra_cells"), col("line")))
    )
    full_schema = StructType.fromDDL(SCHEMAS["revenue_lines"])
    schema = StructType([full_schema[name] for name in columns]).toDDL()
    typed_df = conform_to_schema(
        lines.filter("NOT has_extra_cells"), schema, keep=["file"]
    )
    return TypedLines(typed_df), lines.filter("has_extra_cells").select("file", "line")


def incomplete_files(files: DataFrame) -> DataFrame:
    """Return the delivered files that lack required columns, with the missing column names."""
    incomplete_df = delimited.parse_header(files, list(COLUMN_BY_HEADER)).filter(
        size("missing") > 0
    )
    return incomplete_df.select(
        "payload_id", "file_name", array_join("missing", " ").alias("missing")
    )


def find_lines_with_extra_cells(files: DataFrame) -> DataFrame:
    """Return the lines with more cells than their header, which cannot be mapped to columns."""
    lines = delimited.read_lines(files, list(COLUMN_BY_HEADER)).filter(
        "has_extra_cells"
    )
    return lines.select("payload_id", "file_name", "line_no", "line")


def parse_revenue_lines(files: DataFrame, amount_type: str = "double") -> DataFrame:
    """Parse the well-formed lines of complete files; invalid dates and amounts become null."""
    lines = delimited.read_lines(files, list(COLUMN_BY_HEADER)).filter(
        ~col("has_extra_cells")
    )
    return lines.withColumnsRenamed(COLUMN_BY_HEADER).select(
        "payload_id",
        "line_no",
        "gb_gc_cn",
        "geo_level_2",
        "business_unit",
        "ut_10",
        report_date(col("rev_year"), col("rev_month")).alias("report_date"),
        cast_if_matches(col("revenue"), r"-?[0-9]+(\.[0-9]+)?", amount_type).alias(
            "revenue"
        ),
    )


def _load_revenue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_delivered_files(load(spark, data_dir, "landed_payloads"), "revenue_file")


def revenue_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of all delivered revenue files as one typed table."""
    return parse_revenue_lines(_load_revenue_files(spark, data_dir))


def revenue_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejects to return to the sender: incomplete files and lines with extra cells."""
    files = _load_revenue_files(spark, data_dir)
    header_rejects = incomplete_files(files).select(
        "payload_id",
        "file_name",
        lit(1).alias("line_no"),
        lit("missing columns").alias("reason"),
        col("missing").alias("detail"),
    )
    line_rejects = find_lines_with_extra_cells(files).withColumnRenamed(
        "line", "detail"
    )
    return header_rejects.unionByName(
        line_rejects.withColumn("reason", lit("too many cells"))
    )


def revenue_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column in the delivered files: inferred type, missing and invalid values."""
    cells = delimited.read_unpivoted_cells(_load_revenue_files(spark, data_dir))
    return infer_types(cells, ["column_name"], MAX_INVALID_FRACTION)


def run_revenue_file_load(spark: SparkSession, *, payloads: str, output: str) -> None:
    """Incrementally load delivered revenue files, skipping those already loaded.

    Appends to the ``revenue`` and ``files`` tables and publishes the ``incomplete_files`` and
    ``quarantined_lines`` reports. Both tables are published atomically, so no file is loaded twice.
    """
    landed_payloads = read_table(spark, payloads, "landed_payloads")
    loaded_files = read_appended_table(spark, output, "files", "payload_id bigint")
    new_files = materialize(
        get_delivered_files(
            anti_join_by_key(landed_payloads, loaded_files, "payload_id"),
            "revenue_file",
        )
    )
    with publish(spark, output) as release:
        release.table("revenue", parse_revenue_lines(new_files))
        release.table("files", new_files.select("payload_id", "file_name"))
        release.csv("incomplete_files", incomplete_files(new_files))
        release.csv("quarantined_lines", find_lines_with_extra_cells(new_files))
