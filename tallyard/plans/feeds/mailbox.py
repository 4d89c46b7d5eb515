"""Validate email addresses from SMTP probe responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, when

from tallyard.sources.replies import RESPONSE_ORDER_COLUMNS
from tallyard.sources.tables import load

# SMTP reply code returned when the server accepts a recipient.
SMTP_OK = 250


def classify_addresses(payloads: DataFrame) -> DataFrame:
    """Return the probe count and latest verdict per address, without normalizing addresses."""
    probes = payloads.filter(
        (col("feed") == "mailbox") & col("request_arg").isNotNull()
    )
    return (
        probes.select(
            col("request_arg").alias("address"), "status_code", *RESPONSE_ORDER_COLUMNS
        )
        .distinct()
        .groupBy("address")
        .agg(
            count("*").alias("probes"),
            max_by("status_code", struct(*RESPONSE_ORDER_COLUMNS)).alias("reply_code"),
        )
        .withColumn(
            "verdict", when(col("reply_code") == SMTP_OK, "Success").otherwise("Bad")
        )
    )


def mailbox_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each address was accepted on its latest probe."""
    return classify_addresses(load(spark, data_dir, "landed_payloads"))
