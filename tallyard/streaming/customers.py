"""Streaming RFM measures and target segments, computed from revenue lines and firmographics."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date, zeroifnull
from pyspark.sql.streaming.state import GroupState

from tallyard.plans.companies.segment_model import load_likelihoods
from tallyard.plans.companies.segments import score_businesses
from tallyard.plans.revenue import rfm
from tallyard.sources.scratch import new_scratch_path
from tallyard.sources.tables import read_table, get_table_path
from tallyard.streaming.runtime import (
    KeyState,
    run_append_stream,
    run_upsert_stream,
    deduplicate_stream,
    apply_with_state_per_key,
    read_stream,
    state_groups,
    pre_aggregate,
)

MONTHLY_STATE_SCHEMA = "days array<int>, sums array<decimal(38,2)>"
CUSTOMERS_SCHEMA = (
    "gb_gc_cn string, last_day int, frequency bigint, monetary decimal(38,2)"
)


def run_stream_rfm_measures(
    spark: SparkSession,
    *,
    lines: str,
    output: str,
    floor: Decimal = rfm.MIN_MONTHLY_REVENUE,
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's recency, frequency and monetary value.

    Spark's state store holds each customer's monthly totals. Each micro-batch recomputes the
    affected customers, so a late credit can drop a month back below ``floor``. A new month changes
    every customer's recency, so the table stores ``last_day`` and recency is computed on read.
    """

    def update_customer_state(
        customer_key: tuple, revenue_rows: Iterable[list], state: GroupState | KeyState
    ) -> list[tuple]:
        monthly_totals = dict(zip(*(state.getOption or ())))
        for day, revenue in revenue_rows:
            monthly_totals[day] = monthly_totals.get(day, 0) + revenue
        state.update((list(monthly_totals), list(monthly_totals.values())))
        qualifying_totals = [
            revenue for revenue in monthly_totals.values() if revenue >= floor
        ]
        return [
            (
                *customer_key,
                max(monthly_totals),
                len(qualifying_totals),
                sum(qualifying_totals, Decimal()),
            )
        ]

    revenue_df = rfm.filter_valid_lines(
        read_stream(spark, lines, "revenue_lines")
    ).select(
        "gb_gc_cn",
        unix_date("report_date").alias("day"),
        zeroifnull("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    monthly_df = pre_aggregate(revenue_df, ["gb_gc_cn", "day"], revenue="sum")
    num_groups = state_groups(spark, lines, output)
    updates = apply_with_state_per_key(
        monthly_df,
        ["gb_gc_cn"],
        update_customer_state,
        CUSTOMERS_SCHEMA,
        MONTHLY_STATE_SCHEMA,
        groups=num_groups,
    )
    totals = run_upsert_stream(updates, ["gb_gc_cn"], output, "customers", every)
    return rfm.cast_monetary_to_double(
        rfm.compute_measures_as_of(totals, totals.agg(F.max("last_day")).scalar())
    )


def run_stream_segment_tags(
    spark: SparkSession,
    *,
    businesses: str,
    output: str,
    model: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Tag each business with its target segment once, when it first arrives."""
    likelihoods = load_likelihoods(
        read_table(spark, model, "segment_model") if model else None
    )
    new_businesses = deduplicate_stream(
        read_stream(spark, businesses, "firmographics"), ["duns"]
    )
    tags = score_businesses(new_businesses, likelihoods).select(
        "duns", "pred_segment", "pred_probability"
    )
    return run_append_stream(tags, output, "tags", every)


def stream_rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all revenue lines and return each customer's recency, frequency and monetary value."""
    lines_path = get_table_path(data_dir, "revenue_lines")
    return run_stream_rfm_measures(
        spark, lines=lines_path, output=new_scratch_path(spark, "stream")
    )


def stream_segment_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all firmographics and return each business's target segment."""
    return run_stream_segment_tags(
        spark,
        businesses=get_table_path(data_dir, "firmographics"),
        model=get_table_path(data_dir, "segment_model"),
        output=new_scratch_path(spark, "stream"),
    )
