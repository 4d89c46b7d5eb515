"""HTTP responses and delivered files from the ``landed_payloads`` table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    from_json,
    inline,
    lit,
    posexplode,
    when,
)

from tallyard.operators.keyed import latest_per_key

# Payloads can arrive late and out of order; these columns give the original response order.
RESPONSE_ORDER_COLUMNS = ("fetched_ts", "payload_id")
ENTRY_ORDER_COLUMNS = (*RESPONSE_ORDER_COLUMNS, "entry_no")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}


def parse_responses(payloads: DataFrame, feed: str, schema: str) -> DataFrame:
    """Parse one feed's JSON bodies into ``reply``, recording any error reason in ``failure``."""
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the body
    # in an envelope whose last field is only parsed if the body is a single value.
    envelope = concat(lit('{"reply":'), col("body"), lit(',"_whole":true}'))
    parsed = from_json(
        when(col("status_code") == 200, envelope),
        f"reply struct<{schema}>, _whole boolean, _unparsed string",
        _STRICT_JSON_OPTIONS,
    )
    failure_reason = (
        when(col("status_code").isNull(), "no answer")
        .when(col("status_code") != 200, format_string("status %d", "status_code"))
        .when(col("body").isNull(), "no body")
        .when(col("_whole").isNull() | col("_unparsed").isNotNull(), "invalid JSON")
    )
    return (
        payloads.filter(col("feed") == feed)
        # Use a generator so each row is parsed once, however many filters reference the result.
        .select("*", inline(array(parsed)))
        .withColumn("failure", failure_reason)
        .drop("body", "_whole", "_unparsed")
    )


def get_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the parsed responses that have status 200 and valid JSON."""
    return responses.filter(col("failure").isNull()).drop("failure")


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct failed payloads with their failure ``reason``."""
    failed_df = responses.filter(col("failure").isNotNull()).withColumnRenamed(
        "failure", "reason"
    )
    return failed_df.select("payload_id", "pull_id", "request_arg", "reason").distinct()


def explode_response_entries(responses: DataFrame, field: str) -> DataFrame:
    """Explode an array field of the valid responses into ``entry`` and ``entry_no`` columns."""
    entries = posexplode(col("reply")[field]).alias("entry_no", "entry")
    return get_valid_responses(responses).select(
        "pull_id", *RESPONSE_ORDER_COLUMNS, entries
    )


def get_delivered_files(payloads: DataFrame, feed: str) -> DataFrame:
    """Return a feed's files, with ``file_name`` and ``body``, deduplicated by ``payload_id``."""
    files = payloads.filter(col("feed") == feed).withColumnRenamed(
        "request_arg", "file_name"
    )
    files = files.select("payload_id", "fetched_ts", "file_name", "body")
    return latest_per_key(files, ["payload_id"], ["fetched_ts"]).drop("fetched_ts")
