"""Customer segmentation by recency, frequency and monetary value (RFM).

A customer's month qualifies if its revenue is at least ``floor``. Recency is the number of days
from the customer's latest report to the latest report overall, frequency is the number of
qualifying months, and monetary value is their total revenue. Each measure is scored from 1 to 4,
and the sum of the scores determines the customer's level.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    rint,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tallyard.functions.bands import case_when
from tallyard.functions.dates import report_date
from tallyard.functions.evaluation import evaluate_once
from tallyard.operators.charts import density_curve, histogram
from tallyard.operators.columns import melt
from tallyard.operators.quantiles import SAMPLE_ROWS, QuartileCuts
from tallyard.plans.revenue.reports import read_reports
from tallyard.sources.releases import publish
from tallyard.sources.scratch import materialize_with_metrics
from tallyard.sources.tables import load

MIN_MONTHLY_REVENUE = Decimal(10_000)
MEASURES = ("recency", "frequency", "monetary")
# Minimum total RFM score for each customer level.
LEVEL_THRESHOLDS = (
    (9, "Can't Loose Them"),
    (8, "Champions"),
    (7, "Loyal"),
    (6, "Potential"),
    (5, "Promising"),
    (4, "Needs Attention"),
    (3, "Require Activation"),
)


def _with_report_date(lines: DataFrame) -> DataFrame:
    date_expr = report_date(col("rev_year"), col("rev_month"))
    return lines.withColumn("report_date", evaluate_once(date_expr))


def unusable_lines(lines: DataFrame) -> DataFrame:
    """Return the report lines that lack a customer or a valid month, with the reason."""
    reason_by_column = {"gb_gc_cn": "no customer", "report_date": "no valid month"}
    reason = case_when(
        (col(name).isNull(), message) for name, message in reason_by_column.items()
    )
    return (
        _with_report_date(lines)
        .select(*lines.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines with a customer and a valid month, and add ``report_date``."""
    return _with_report_date(lines).dropna(subset=["gb_gc_cn", "report_date"])


def aggregate_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Sum revenue per customer and ``report_date``, exact to the cent."""
    grouped = filter_valid_lines(lines).groupBy("gb_gc_cn", "report_date")
    return grouped.agg(F.sum("revenue").alias("revenue"))


def aggregate_customer_totals(
    monthly_df: DataFrame, floor: Decimal = MIN_MONTHLY_REVENUE
) -> DataFrame:
    """Return each customer's ``last_day`` and the count and revenue of their qualifying months."""
    revenue = zeroifnull("revenue")
    return monthly_df.groupBy("gb_gc_cn").agg(
        unix_date(F.max("report_date")).alias("last_day"),
        count_if(revenue >= floor).alias("frequency"),
        F.sum(when(revenue >= floor, revenue)).alias("monetary"),
    )


def compute_measures_as_of(totals: DataFrame, snapshot_day: Column) -> DataFrame:
    """Compute RFM measures as of ``snapshot_day`` for customers with a qualifying month."""
    recency = (snapshot_day - col("last_day")).cast("int").alias("recency")
    return totals.filter(col("frequency") > 0).select(
        "gb_gc_cn", recency, "frequency", "monetary"
    )


def compute_customer_measures(
    lines: DataFrame, floor: Decimal = MIN_MONTHLY_REVENUE, offset_days: int = 0
) -> DataFrame:
    """Compute RFM measures as of ``offset_days`` after the latest report, scanning ``lines`` once."""
    totals = aggregate_customer_totals(aggregate_monthly_revenue(lines), floor)
    totals, metrics = materialize_with_metrics(totals, last_day=F.max("last_day"))
    return compute_measures_as_of(totals, lit(metrics["last_day"]) + offset_days)


def _with_scores(
    measures: DataFrame, quartiles: QuartileCuts, split_monetary_ties: bool
) -> DataFrame:
    scores = {
        "r": 5 - quartiles.score("recency", split_ties=True),
        "f": quartiles.score("frequency", split_ties=True),
        "m": quartiles.score("monetary", split_ties=split_monetary_ties),
    }
    return measures.withColumns(scores)


def segment_customers(measures: DataFrame) -> DataFrame:
    """Add exact quartile scores, the concatenated segment code, the total score and the level.

    Recency and frequency have low cardinality, so ties are broken by customer code to keep the
    quartiles equal in size. Equal monetary values always get the same score.
    """
    quartiles = QuartileCuts.exact(measures, MEASURES, "gb_gc_cn")
    total_score = col("r") + col("f") + col("m")
    return _with_scores(measures, quartiles, split_monetary_ties=False).withColumns(
        {
            "rfm_segment": concat("r", "f", "m"),
            "rfm_score": total_score,
            "rfm_level": case_when(
                (total_score >= min_score, level)
                for min_score, level in LEVEL_THRESHOLDS
            ),
        }
    )


def score_customers_approximately(
    measures: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Score customers using quartiles estimated from about ``sample_rows`` rows, or all if fewer."""
    quartiles = QuartileCuts.estimated(measures, MEASURES, "gb_gc_cn", sample_rows)
    scored_df = _with_scores(measures, quartiles, split_monetary_ties=True)
    return scored_df.withColumn("rfm_score", col("r") + col("f") + col("m"))


def summarize_levels(segments: DataFrame) -> DataFrame:
    """Return the rounded mean measures and the customer and segment counts per level."""
    means = [
        rint(F.sum(name).cast("double") / count("*"))
        .cast("bigint")
        .alias(f"{name}_mean")
        for name in MEASURES
    ]
    return segments.groupBy("rfm_level").agg(
        *means,
        count("*").alias("customers"),
        count_distinct("rfm_segment").alias("segments"),
    )


def build_bubble_grid(segments: DataFrame) -> DataFrame:
    """Aggregate customers by recency, frequency and level for a bubble chart.

    ``bubble_size`` is the group's maximum monetary value divided by the overall maximum.
    """
    grid = segments.groupBy("recency", "frequency", "rfm_level").agg(
        count("*").alias("customers"),
        F.sum("monetary").cast("double").alias("monetary"),
        F.max("monetary").cast("double").alias("bubble_size"),
    )
    max_monetary = segments.agg(F.max("monetary").cast("double")).scalar()
    return grid.withColumn("bubble_size", try_divide("bubble_size", max_monetary))


def cast_monetary_to_double(df: DataFrame) -> DataFrame:
    """Cast ``monetary`` to double for reporting; it stays a decimal during aggregation."""
    return df.withColumn("monetary", col("monetary").cast("double"))


def _load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_customer_measures(load(spark, data_dir, "revenue_lines"))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM measures, quartile scores and level."""
    return cast_monetary_to_double(segment_customers(_load_measures(spark, data_dir)))


def rfm_segments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact RFM measures with approximate quartile scores."""
    return cast_monetary_to_double(
        score_customers_approximately(_load_measures(spark, data_dir))
    )


def rfm_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean RFM measures of each customer level."""
    return summarize_levels(segment_customers(_load_measures(spark, data_dir)))


def rfm_bubble_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for a recency-by-frequency bubble chart."""
    return build_bubble_grid(segment_customers(_load_measures(spark, data_dir)))


def rfm_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density curve for each RFM measure."""
    long_df = melt(_load_measures(spark, data_dir), MEASURES).withColumnRenamed(
        "column_name", "measure"
    )
    return density_curve(long_df, "value", ["measure"], margin=3, resolution=64)


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each RFM measure, to plot under its density curve."""
    long_df = melt(_load_measures(spark, data_dir), MEASURES).withColumnRenamed(
        "column_name", "measure"
    )
    return histogram(long_df, "value", ["measure"], bins=50)


def run_rfm_segments(
    spark: SparkSession,
    *,
    reports: str,
    output: str,
    floor: Decimal = MIN_MONTHLY_REVENUE,
    offset_days: int = 0,
) -> None:
    """Segment customers from comma- or tab-separated revenue reports.

    Publishes the ``customers`` table and the ``levels``, ``malformed_lines``, ``unfit_cells`` and
    ``unusable_lines`` reports.
    """
    read_result, malformed_df = read_reports(
        spark, reports, ["gb_gc_cn", "rev_year", "rev_month", "revenue"]
    )
    segments = segment_customers(
        compute_customer_measures(read_result.rows, floor, offset_days)
    )
    with publish(spark, output) as release:
        release.table("customers", cast_monetary_to_double(segments))
        release.csv("levels", summarize_levels(segments))
        release.csv("malformed_lines", malformed_df)
        release.csv("unfit_cells", read_result.unfit_cells)
        release.csv("unusable_lines", unusable_lines(read_result.rows))
