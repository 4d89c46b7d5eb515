"""Revenue totals and extracts. Sums use decimals for cent precision and are output as doubles."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tallyard.functions.dates import report_date
from tallyard.functions.text import zero_pad
from tallyard.operators.ordering import take_first_n
from tallyard.sources.releases import publish
from tallyard.sources.tables import load, read_table

PRODUCT_UNITS = (
    "cloud",
    "analytics",
    "security",
    "storage",
    "servers",
    "networks",
    "automation",
    "training",
)
DEFAULT_CUSTOMER = "AC0000000"
MIN_PAYING_REVENUE = Decimal("0.001")


def total_revenue(condition: Column | None = None) -> Column:
    """Sum revenue, optionally only for rows matching ``condition``. A null sum becomes 0."""
    revenue = col("revenue") if condition is None else when(condition, col("revenue"))
    return zeroifnull(F.sum(revenue)).cast("double").alias("revenue")


def _month_key() -> Column:
    return zero_pad(col("rev_month"), 2).alias("month_key")


def aggregate_unit_totals(lines: DataFrame) -> DataFrame:
    """Sum revenue per business unit and per product unit in a single pass."""
    subtotals_df = lines.groupBy("business_unit", "ut_10").agg(
        F.sum("revenue").alias("revenue")
    )
    unpivoted_df = subtotals_df.unpivot(
        "revenue", ["business_unit", "ut_10"], "dimension", "unit"
    )
    return (
        unpivoted_df.dropna(subset="unit")
        .groupBy("dimension", "unit")
        .agg(total_revenue())
    )


def build_customer_unit_matrix(
    lines: DataFrame, units: Sequence[str] = PRODUCT_UNITS
) -> DataFrame:
    """Pivot revenue to one row per customer, with a column per listed unit and ``other_units``."""
    unit = col("ut_10")
    # Conditional aggregation needs one shuffle, whereas pivot() needs two.
    unit_totals = [total_revenue(unit == name).alias(name) for name in units]
    other_total = total_revenue(~unit.isin(list(units))).alias("other_units")
    valid_df = lines.filter(col("gb_gc_cn").isNotNull() & unit.isNotNull())
    return valid_df.groupBy("gb_gc_cn").agg(*unit_totals, other_total)


def summarize_by_month(lines: DataFrame) -> DataFrame:
    """Sum revenue by customer, month of the year (not validated) and business unit."""
    valid_df = lines.dropna(subset=["gb_gc_cn", "rev_month", "business_unit"])
    return valid_df.groupBy("gb_gc_cn", _month_key(), "business_unit").agg(
        total_revenue()
    )


def get_customer_lines(lines: DataFrame, customer: str) -> DataFrame:
    """Return a customer's revenue lines with report dates, keeping lines with an invalid month."""
    return lines.filter(col("gb_gc_cn") == customer).select(
        "gb_gc_cn",
        "geo_level_2",
        "business_unit",
        "ut_10",
        "rev_year",
        _month_key(),
        report_date(col("rev_year"), col("rev_month")).alias("report_date"),
        col("revenue").cast("double"),
    )


def rank_top_markets(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top markets, ranked by customers with positive net revenue in that market."""
    markets_df = (
        lines.dropna(subset=["gb_gc_cn", "geo_level_2"])
        .groupBy("gb_gc_cn", "geo_level_2")
        .agg(F.sum("revenue").alias("revenue"))
        .filter(col("revenue") >= MIN_PAYING_REVENUE)
        .groupBy("geo_level_2")
        .agg(count("*").alias("customers"))
    )
    return take_first_n(
        markets_df, [-col("customers"), col("geo_level_2")], limit, "market_rank"
    )


def reconcile_customers(master_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Label each customer code as found in the master, the revenue report or both; sort by code."""
    has_code = col("gb_gc_cn").isNotNull()
    companies_df = (
        master_df.filter(has_code)
        .groupBy("gb_gc_cn")
        .agg(count("*").alias("companies"))
    )
    revenue = lines.filter(has_code).groupBy("gb_gc_cn")
    revenue = revenue.agg(count("*").alias("line_count"), total_revenue())
    presence = (
        when(col("companies").isNull(), "revenue_only")
        .when(col("line_count").isNull(), "master_only")
        .otherwise("both")
    )
    return (
        companies_df.join(revenue, "gb_gc_cn", "full")
        .select(
            "gb_gc_cn", presence.alias("presence"), "companies", "line_count", "revenue"
        )
        .orderBy("gb_gc_cn")
    )


def revenue_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per business unit and per product unit."""
    return aggregate_unit_totals(load(spark, data_dir, "revenue_lines"))


def revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer, pivoted by product unit."""
    return build_customer_unit_matrix(load(spark, data_dir, "revenue_lines"))


def revenue_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by customer, month of the year and business unit."""
    return summarize_by_month(load(spark, data_dir, "revenue_lines"))


def customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all revenue lines for the default customer."""
    return get_customer_lines(load(spark, data_dir, "revenue_lines"), DEFAULT_CUSTOMER)


def customers_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten markets by number of paying customers."""
    return rank_top_markets(load(spark, data_dir, "revenue_lines"))


def customer_master_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customer codes between the company master and the revenue report."""
    master_df = load(spark, data_dir, "company_master")
    return reconcile_customers(master_df, load(spark, data_dir, "revenue_lines"))


def run_revenue_matrix(
    spark: SparkSession,
    *,
    lines: str,
    output: str,
    units: Sequence[str] = PRODUCT_UNITS
) -> None:
    """Export revenue by customer and product unit to the CSV directory ``matrix``."""
    matrix_df = build_customer_unit_matrix(
        read_table(spark, lines, "revenue_lines"), units
    )
    with publish(spark, output) as release:
        release.csv("matrix", matrix_df)


def run_revenue_month_summary(spark: SparkSession, *, lines: str, output: str) -> None:
    """Export revenue by customer, month and business unit to the CSV directory ``summary``."""
    with publish(spark, output) as release:
        release.csv(
            "summary", summarize_by_month(read_table(spark, lines, "revenue_lines"))
        )


def run_customer_extract(
    spark: SparkSession, *, lines: str, output: str, customer: str = DEFAULT_CUSTOMER
) -> None:
    """Export one customer's revenue lines to the CSV directory ``extract``."""
    extract_df = get_customer_lines(read_table(spark, lines, "revenue_lines"), customer)
    with publish(spark, output) as release:
        release.csv("extract", extract_df)
