"""Monthly unique visitor counts reported by the audience service for a list of audiences."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, lit

from tallyard.functions.dates import list_month_labels
from tallyard.operators.keyed import latest_per_key, semi_join_by_key
from tallyard.plans.audiences.traffic import FIRST_MONTH, LAST_MONTH
from tallyard.sources.files import read_id_lines
from tallyard.sources.releases import publish
from tallyard.sources.replies import (
    RESPONSE_ORDER_COLUMNS,
    get_valid_responses,
    parse_responses,
)
from tallyard.sources.scratch import materialize_with_count
from tallyard.sources.tables import load, read_table

log = logging.getLogger(__name__)

RESPONSE_SCHEMA = "audienceStatsReports array<struct<uniques bigint>>"
REPORT_HEADERS = ("Audience ID", "Monthly Uniques", "Month")


def extract_monthly_uniques(
    payloads: DataFrame, audience_ids: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Extract the unique count for each requested audience and month from the latest valid response.

    The service returns 0 when it has no data, so zero counts are dropped along with nulls.
    """
    responses = parse_responses(payloads, "stats", RESPONSE_SCHEMA)
    uniques = (
        get_valid_responses(responses)
        .filter(col("request_arg").isin(list(months)))
        .select(
            "audience_id",
            get("reply.audienceStatsReports", 0)["uniques"].alias("monthly_uniques"),
            col("request_arg").alias("ref_month"),
            *RESPONSE_ORDER_COLUMNS,
        )
    )
    latest = latest_per_key(
        uniques, ["audience_id", "ref_month"], RESPONSE_ORDER_COLUMNS
    ).drop(*RESPONSE_ORDER_COLUMNS)
    return semi_join_by_key(
        latest.filter(col("monthly_uniques") != 0), audience_ids, "audience_id"
    )


def find_missing_months(
    uniques: DataFrame, audience_ids: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Return the audience-month pairs missing from the output of :func:`extract_monthly_uniques`."""
    expected = audience_ids.select("audience_id").dropna().distinct()
    expected = expected.withColumn("ref_month", explode(lit(list(months))))
    return expected.join(uniques, ["audience_id", "ref_month"], "left_anti")


def _listed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "audience_requests").filter(
        col("list_name") == "stats"
    )


def monthly_uniques_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly unique visitors reported by the service for the requested audiences."""
    months = list_month_labels(FIRST_MONTH, LAST_MONTH)
    payloads = load(spark, data_dir, "landed_payloads")
    return extract_monthly_uniques(payloads, _listed(spark, data_dir), months)


def monthly_uniques_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience-month pairs that need to be requested from the service again."""
    months = list_month_labels(FIRST_MONTH, LAST_MONTH)
    uniques = monthly_uniques_report(spark, data_dir)
    return find_missing_months(uniques, _listed(spark, data_dir), months)


def run_monthly_uniques_report(
    spark: SparkSession,
    *,
    ids: str,
    payloads: str,
    output: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> None:
    """Report the service's monthly uniques for audiences listed in text files, one ID per line.

    Publishes the tab-separated directory ``monthly_stats_<last month>`` (skipped if it would be
    empty) and the reports ``missing_figures`` and ``unreadable_ids``.
    """
    months = list_month_labels(first_month, last_month)
    parsed_ids = read_id_lines(spark, ids, "audience_id")
    responses = read_table(spark, payloads, "landed_payloads")
    uniques, row_count = materialize_with_count(
        extract_monthly_uniques(responses, parsed_ids.rows, months)
    )
    with publish(spark, output) as release:
        release.csv(
            "missing_figures", find_missing_months(uniques, parsed_ids.rows, months)
        )
        release.csv("unreadable_ids", parsed_ids.unfit_cells.drop("column"))
        if row_count:
            release.csv(
                f"monthly_stats_{months[-1]}", uniques.toDF(*REPORT_HEADERS), "\t"
            )
        else:
            log.warning(
                "No listed audience has a figure from %s to %s", first_month, last_month
            )
