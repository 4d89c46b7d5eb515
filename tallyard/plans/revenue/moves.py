"""Track changes in customers' RFM levels caused by newly delivered revenue files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, month, when, year

from tallyard.operators.keyed import anti_join_by_key
from tallyard.plans.revenue.reports import (
    incomplete_files,
    find_lines_with_extra_cells,
    parse_revenue_lines,
)
from tallyard.plans.revenue.rfm import (
    compute_customer_measures,
    segment_customers,
    cast_monetary_to_double,
)
from tallyard.sources.releases import read_appended_table, publish
from tallyard.sources.replies import get_delivered_files
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load, read_table

AMOUNT_TYPE = "decimal(28,2)"
BOOKINGS_SCHEMA = (
    f"gb_gc_cn string, rev_year string, rev_month string, revenue {AMOUNT_TYPE}"
)


def parse_bookings(files: DataFrame) -> DataFrame:
    """Parse lines with a customer and a valid month, rounding the raw amount text to cents."""
    lines = parse_revenue_lines(files, AMOUNT_TYPE).dropna(
        subset=["gb_gc_cn", "report_date"]
    )
    return lines.select(
        "gb_gc_cn",
        format_string("%04d", year("report_date")).alias("rev_year"),
        month("report_date").cast("string").alias("rev_month"),
        "revenue",
    )


def _union_bookings(lines: DataFrame, bookings: DataFrame) -> DataFrame:
    return lines.select(bookings.columns).union(bookings)


def _compute_segments(lines: DataFrame) -> DataFrame:
    return segment_customers(compute_customer_measures(lines))


def compute_level_moves(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two segmentations, setting ``movement`` to new, dropped, same, up or down."""
    before_scores, after_scores = (
        segments.selectExpr(
            "gb_gc_cn", f"rfm_score AS score_{suffix}", f"rfm_level AS level_{suffix}"
        )
        for segments, suffix in ((before_df, "before"), (after_df, "after"))
    )
    movement = (
        when(col("score_before").isNull(), "new")
        .when(col("score_after").isNull(), "dropped")
        .when(col("level_before") == col("level_after"), "same")
        .when(col("score_before") < col("score_after"), "up")
        .otherwise("down")
    )
    return before_scores.join(after_scores, "gb_gc_cn", "full").withColumn(
        "movement", movement
    )


def rfm_level_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's score and level before and after adding the delivered revenue files."""
    lines = load(spark, data_dir, "revenue_lines")
    files = get_delivered_files(
        load(spark, data_dir, "landed_payloads"), "revenue_file"
    )
    return compute_level_moves(
        _compute_segments(lines),
        _compute_segments(_union_bookings(lines, parse_bookings(files))),
    )


def run_rfm_level_moves(
    spark: SparkSession, *, lines: str, payloads: str, output: str
) -> None:
    """Incrementally load new revenue files and publish the resulting RFM level changes.

    Appends to the ``bookings`` and ``files`` tables, overwrites ``customers`` and ``moves``, and
    publishes the ``incomplete_files``, ``quarantined_lines`` and ``unusable_lines`` reports.
    """
    landed_payloads = read_table(spark, payloads, "landed_payloads")
    loaded_files = read_appended_table(spark, output, "files", "payload_id bigint")
    new_files = materialize(
        get_delivered_files(
            anti_join_by_key(landed_payloads, loaded_files, "payload_id"),
            "revenue_file",
        )
    )
    existing_bookings = read_appended_table(spark, output, "bookings", BOOKINGS_SCHEMA)
    history = _union_bookings(
        read_table(spark, lines, "revenue_lines"), existing_bookings
    )
    is_invalid = "gb_gc_cn IS NULL OR report_date IS NULL OR revenue IS NULL"
    with publish(spark, output) as release:
        release.table("files", new_files.select("payload_id", "file_name"))
        updated_segments = _compute_segments(
            _union_bookings(
                history, release.table("bookings", parse_bookings(new_files))
            )
        )
        release.table("customers", cast_monetary_to_double(updated_segments))
        release.table(
            "moves", compute_level_moves(_compute_segments(history), updated_segments)
        )
        release.csv("incomplete_files", incomplete_files(new_files))
        release.csv("quarantined_lines", find_lines_with_extra_cells(new_files))
        release.csv(
            "unusable_lines",
            parse_revenue_lines(new_files, AMOUNT_TYPE).filter(is_invalid),
        )
