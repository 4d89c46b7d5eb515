"""Ingest the event planner feed: paginated JSON downloads ("pulls") with mixed-type fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    is_variant_null,
    length,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyard.functions.dates import parse_instant
from tallyard.functions.evaluation import evaluate_once
from tallyard.functions.json_text import quote_long_numbers
from tallyard.functions.text import cast_if_matches
from tallyard.operators.chains import filter_reachable_links
from tallyard.operators.keyed import latest_per_key
from tallyard.sources.database import NO_VALUE, DEFAULT_VARCHAR_LENGTH, replace_table
from tallyard.sources.releases import read_appended_table, publish
from tallyard.sources.replies import (
    ENTRY_ORDER_COLUMNS,
    RESPONSE_ORDER_COLUMNS,
    get_failed_responses,
    get_valid_responses,
    parse_responses,
    explode_response_entries,
)
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load, read_table

# Columns of the flattened table, in order, mapped to their source planner fields.
FIELD_BY_COLUMN = {
    "record_id": None,
    "planning_status": "Planning Status",
    "landing_market": "Landing Market",
    "target_geo": "Target Geo",
    "event_type": "Event Type",
    "event_name": "Event Name",
    "start_date": "Start Date",
    "city_and_state": "City and State",
    "total_cost": "Total Cost",
    "objective": "Objective",
    "audience_role": "Audience Role",
    "originating_team": "Originating Team",
    "campaign_code": "Campaign Code",
    "end_date": "End Date",
    "region_market": "Americas Region and/or Market",
    "hub_us_only": "Hub (US only)",
    "expected_size": "Expected Size",
    "evnt_brief_id": "2022 EMB #",
    "createtime": None,
    "delivery_method": "Delivery Method",
    "expected_responses": "Expected Responses",
    "levers": "Levers",
    "quarter": "Quarter",
}
FIELD_COLUMNS = tuple(column for column, field in FIELD_BY_COLUMN.items() if field)
NUMERIC_COLUMNS = ("total_cost", "expected_responses")
HISTORY_KEY = ["pull_id", "record_id"]
HISTORY_FIELDS = ["planning_status", "landing_market"]
HISTORY_SCHEMA = """
    pull_id bigint, record_id string, planning_status string, landing_market string,
    fetched_ts timestamp_ntz, payload_id bigint, entry_no int"""
FIRST_PAGE_TOKEN = "0"


def parse_planner_pages(
    payloads: DataFrame, columns: Sequence[str] = FIELD_COLUMNS
) -> DataFrame:
    """Parse the planner feed, reading only the source fields for ``columns``."""
    fields_ddl = ", ".join(f"`{FIELD_BY_COLUMN[column]}` variant" for column in columns)
    record_ddl = f"id string, createdTime string, fields struct<{fields_ddl}>"
    payloads = payloads.withColumn("body", quote_long_numbers(col("body")))
    return parse_responses(payloads, "planner", f"records array<struct<{record_ddl}>>")


def _field_text(field: Column) -> Column:
    joined_items = array_join(field.try_cast("array<string>"), ", ")
    text = coalesce(joined_items, field.cast("string"), lit(""))
    return when(is_variant_null(field), NO_VALUE).otherwise(text)


def explode_record_versions(
    pages: DataFrame, columns: Sequence[str] = FIELD_COLUMNS
) -> DataFrame:
    """Explode pages into one row per record version, with fields cast to strings.

    Missing fields become empty strings, JSON nulls become ``No Value``, and arrays are joined
    with commas.
    """
    entry = col("entry")
    fields = array(*[entry["fields"][FIELD_BY_COLUMN[column]] for column in columns])
    records = (
        explode_response_entries(pages, "records")
        .filter(entry["id"].isNotNull())
        .select(
            "pull_id",
            *ENTRY_ORDER_COLUMNS,
            entry["id"].alias("record_id"),
            entry["createdTime"].alias("createtime"),
            evaluate_once(transform(fields, _field_text)).alias("texts"),
        )
    )
    string_columns = {column: records["texts"][i] for i, column in enumerate(columns)}
    return records.withColumns(string_columns).drop("texts")


def parse_integer(column: str) -> Column:
    """Cast a string column to bigint if it consists of 1 to 18 digits, otherwise return null."""
    return cast_if_matches(col(column), "[0-9]{1,18}", "bigint")


def _validate_latest_records(pages: DataFrame) -> DataFrame:
    latest_df = latest_per_key(
        explode_record_versions(pages), ["record_id"], ENTRY_ORDER_COLUMNS
    )
    length_violations = [
        when(length(column) > DEFAULT_VARCHAR_LENGTH, column)
        for column in FIELD_COLUMNS
    ]
    return latest_df.withColumn(
        "reason", concat(coalesce(*length_violations), lit(" too long"))
    )


def flatten_records(pages: DataFrame) -> DataFrame:
    """Return each record's latest version as a typed row, unless a field exceeds the VARCHAR limit."""
    typed_columns = {column: parse_integer(column) for column in NUMERIC_COLUMNS}
    typed_columns["createtime"] = parse_instant(col("createtime"))
    valid_df = _validate_latest_records(pages).filter(col("reason").isNull())
    return valid_df.withColumns(typed_columns).select(*FIELD_BY_COLUMN)


def rejected_records(pages: DataFrame) -> DataFrame:
    """Return the records rejected by :func:`flatten_records`, with the reason."""
    rejected_df = _validate_latest_records(pages).dropna(subset="reason")
    return rejected_df.select("record_id", "payload_id", "reason")


def _get_latest_versions_per_pull(payloads: DataFrame) -> DataFrame:
    pages = parse_planner_pages(payloads.dropna(subset="pull_id"), HISTORY_FIELDS)
    latest_df = latest_per_key(
        explode_record_versions(pages, HISTORY_FIELDS), HISTORY_KEY, ENTRY_ORDER_COLUMNS
    )
    return latest_df.select(*HISTORY_KEY, *HISTORY_FIELDS, *ENTRY_ORDER_COLUMNS)


def build_pull_history(payloads: DataFrame) -> DataFrame:
    """Return the latest planning status and landing market per pull and record."""
    return _get_latest_versions_per_pull(payloads).drop(*ENTRY_ORDER_COLUMNS)


def read_stored_history(spark: SparkSession, output: str) -> DataFrame:
    """Read and deduplicate the table written by :func:`run_planner_history_append`.

    The result has the same schema as :func:`build_pull_history`.
    """
    versions = read_appended_table(spark, output, "history", HISTORY_SCHEMA)
    return latest_per_key(versions, HISTORY_KEY, ENTRY_ORDER_COLUMNS).drop(
        *ENTRY_ORDER_COLUMNS
    )


def classify_pulls(payloads: DataFrame) -> DataFrame:
    """Classify each pull as ``complete``, ``broken`` or ``loop`` by following its page tokens."""
    payloads = payloads.filter((col("feed") == "planner") & col("pull_id").isNotNull())
    responses = parse_responses(
        payloads, "planner", "records array<struct<id string>>, offset string"
    )
    pages = (
        get_valid_responses(responses)
        .dropna(subset="request_arg")
        .select(
            "pull_id",
            col("request_arg").alias("node"),
            col("reply.offset").alias("next"),
            zeroifnull(array_size("reply.records")).alias("records"),
            *RESPONSE_ORDER_COLUMNS,
        )
    )
    pages = latest_per_key(pages, ["pull_id", "node"], RESPONSE_ORDER_COLUMNS).drop(
        *RESPONSE_ORDER_COLUMNS
    )
    reachable_pages = filter_reachable_links(pages, "pull_id", FIRST_PAGE_TOKEN)

    # A chain with one more distinct token than pages references a missing page.
    tokens = reachable_pages.select(
        "*", posexplode(array("node", "next")).alias("is_next", "token")
    )
    page_count = count_if(col("is_next") == 0)
    outcome = (
        when(bool_or(col("next").isNull()), "complete")
        .when(count_distinct("token") == page_count, "loop")
        .otherwise("broken")
    )
    chain_stats = tokens.groupBy("pull_id").agg(
        outcome.alias("outcome"),
        page_count.alias("page_count"),
        F.sum(col("records") * col("is_next")).alias("record_count"),
    )
    empty_chain_defaults = {"outcome": "broken", "page_count": 0, "record_count": 0}
    pulls = payloads.select("pull_id").distinct()
    return pulls.join(chain_stats, "pull_id", "left").fillna(empty_chain_defaults)


def planner_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each planner record as a flat, typed row."""
    return flatten_records(
        parse_planner_pages(load(spark, data_dir, "landed_payloads"))
    )


def planner_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planning status and landing market history across all pulls."""
    return build_pull_history(load(spark, data_dir, "landed_payloads"))


def planner_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's pagination outcome and its page and record counts."""
    return classify_pulls(load(spark, data_dir, "landed_payloads"))


def run_planner_records_load(
    spark: SparkSession,
    *,
    payloads: str,
    output: str,
    jdbc_url: str | None = None,
    jdbc_table: str = "planner_records",
) -> None:
    """Flatten the planner records and overwrite the published table.

    Publishes the ``records`` table, the ``export`` CSV directory and the ``counts``,
    ``failed_pages`` and ``rejected_records`` reports. If ``jdbc_url`` is set, also overwrites the
    database table.
    """
    parsed_df = parse_planner_pages(read_table(spark, payloads, "landed_payloads"))
    pages = materialize(latest_per_key(parsed_df, ["payload_id"], ["fetched_ts"]))
    counts = get_valid_responses(pages).agg(
        count("*").alias("pages"),
        zeroifnull(F.sum(array_size("reply.records"))).alias("records"),
    )
    with publish(spark, output) as release:
        records = release.table("records", flatten_records(pages))
        release.csv("export", records)
        release.csv("counts", counts)
        release.csv("failed_pages", get_failed_responses(pages))
        release.csv("rejected_records", rejected_records(pages))
        if jdbc_url:
            replace_table(records, jdbc_url, jdbc_table)


def run_planner_history_append(
    spark: SparkSession, *, payloads: str, output: str
) -> None:
    """Append each pull's new or more recent record versions to the ``history`` table.

    The table is append-only, so a late-arriving page can add a second row for the same pull and
    record. Read it with :func:`read_stored_history`, which keeps the latest row per key.
    """
    incoming_df = _get_latest_versions_per_pull(
        read_table(spark, payloads, "landed_payloads")
    )
    existing_df = read_appended_table(spark, output, "history", HISTORY_SCHEMA)
    incoming_version, existing_version = (
        struct(*[df[name] for name in ENTRY_ORDER_COLUMNS])
        for df in (incoming_df, existing_df)
    )
    is_duplicate_or_stale = [
        *[incoming_df[name] == existing_df[name] for name in HISTORY_KEY],
        incoming_version <= existing_version,
    ]
    with publish(spark, output) as release:
        release.table(
            "history", incoming_df.join(existing_df, is_duplicate_or_stale, "left_anti")
        )
