"""Refresh the audience map from the audience service's listing.

The map's attributes are corrected manually, so existing audiences keep them and only their name,
price and size are updated. Attributes of new audiences are parsed from their names.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    struct,
    timestamp_seconds,
    translate,
    when,
)

from tallyard.functions.dates import instant_to_ntz
from tallyard.functions.text import cast_if_matches
from tallyard.operators.keyed import latest_per_key
from tallyard.operators.partitioning import get_shuffle_partitions
from tallyard.plans.audiences.taxonomy import DEFAULT_SITE, parse_name_attributes
from tallyard.sources.bucketed import BucketedTable, read_bucketed, write_bucketed
from tallyard.sources.database import DEFAULT_VARCHAR_LENGTH, replace_table
from tallyard.sources.files import read_escaped_tsv, write_escaped_tsv
from tallyard.sources.releases import publish
from tallyard.sources.replies import (
    ENTRY_ORDER_COLUMNS,
    get_failed_responses,
    parse_responses,
    explode_response_entries,
)
from tallyard.sources.scratch import materialize, new_scratch_path
from tallyard.sources.tables import SCHEMAS, load, read_table, get_table_path

PAGE_SCHEMA = """
    Audience array<struct<
        id string, name string, purchased string, uniques double, effectiveCPM double>>"""


def parse_listing_pages(payloads: DataFrame) -> DataFrame:
    """Parse the listing feed."""
    return parse_responses(payloads, "listing", PAGE_SCHEMA)


def explode_listing_entries(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per entry, with a CPM of 0 for unpurchased audiences."""
    entry = col("entry")
    return explode_response_entries(pages, "Audience").select(
        cast_if_matches(entry["id"], "-?[0-9]+", "bigint").alias("audience_id"),
        *ENTRY_ORDER_COLUMNS,
        entry["name"].alias("listed_name"),
        when(entry["purchased"] == "N", 0.0)
        .otherwise(entry["effectiveCPM"])
        .alias("cpm"),
        entry["uniques"].alias("uniques_30d"),
    )


def display_name() -> Column:
    """Return an entry's name as it is stored in the tables, with tabs replaced by spaces."""
    return translate("listed_name", "\t", " ").alias("audience_name")


def _validate_latest_entries(entries: DataFrame) -> DataFrame:
    name = col("listed_name")
    reason = when(name.isNull(), "no name").when(
        length(name) > DEFAULT_VARCHAR_LENGTH, "name too long"
    )
    latest = latest_per_key(
        entries.dropna(subset="audience_id"), ["audience_id"], ENTRY_ORDER_COLUMNS
    )
    return latest.withColumn("reason", reason)


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return entries with no ID, and each audience's latest entry if its name is null or too long."""
    missing_id = entries.filter(col("audience_id").isNull()).withColumn(
        "reason", lit("no id")
    )
    rejected = (
        _validate_latest_entries(entries)
        .dropna(subset="reason")
        .unionByName(missing_id.distinct())
    )
    return rejected.select("payload_id", "entry_no", "audience_id", "reason")


def read_audience_map(spark: SparkSession, path: str) -> BucketedTable:
    """Read a stored audience map, preserving its bucketing if it was published by a refresh."""
    return read_bucketed(spark, path, SCHEMAS["audience_map"])


def _get_latest_rows(stored_map: BucketedTable) -> DataFrame:
    return latest_per_key(stored_map.rows, ["audience_id"], ["update_ts"])


def refresh_audience_map(
    entries: DataFrame,
    stored_map: BucketedTable,
    run_time: datetime,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Build the new audience map from the listing entries. A naive ``run_time`` is treated as UTC.

    If the stored map is bucketed, the entries are repartitioned to match so the map is not shuffled.
    """
    parsed = parse_name_attributes(col("listed_name"), site)
    existing = _get_latest_rows(stored_map).select(
        "audience_id", struct(*parsed).alias("known")
    )
    attributes = [
        when(col("known").isNull(), value)
        .otherwise(coalesce(col("known")[name], lit("")))
        .alias(name)
        for name, value in parsed.items()
    ]
    epoch_seconds = int(run_time.replace(tzinfo=run_time.tzinfo or UTC).timestamp())
    update_ts = timestamp_seconds(lit(epoch_seconds)).alias("update_ts")
    valid_entries = _validate_latest_entries(entries).filter(col("reason").isNull())
    if stored_map.buckets:
        valid_entries = valid_entries.repartition(stored_map.buckets, "audience_id")
    return valid_entries.join(existing, "audience_id", "left").select(
        "audience_id", display_name(), "cpm", "uniques_30d", *attributes, update_ts
    )


def diff_audience_maps(old_map: BucketedTable, new_map: BucketedTable) -> DataFrame:
    """Return the audiences that were ``added``, ``removed``, ``renamed`` or ``repriced``.

    A rename takes precedence over a price change. Maps with the same number of buckets are compared
    without a shuffle.
    """
    compared_fields = struct("audience_name", "cpm")
    old = _get_latest_rows(old_map).select("audience_id", compared_fields.alias("old"))
    new = new_map.rows.select("audience_id", compared_fields.alias("new"))
    return (
        old.join(new, "audience_id", "full")
        .selectExpr(
            "audience_id",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN NOT old.audience_name <=> new.audience_name THEN 'renamed'
            WHEN NOT old.cpm <=> new.cpm THEN 'repriced' END AS change""",
            "old.audience_name AS old_name",
            "new.audience_name AS new_name",
            "old.cpm AS old_cpm",
            "new.cpm AS new_cpm",
        )
        .dropna(subset="change")
    )


def _load_and_refresh_map(
    spark: SparkSession, data_dir: str
) -> tuple[BucketedTable, DataFrame]:
    entries = explode_listing_entries(
        parse_listing_pages(load(spark, data_dir, "landed_payloads"))
    )
    stored = read_audience_map(spark, get_table_path(data_dir, "audience_map"))
    return stored, refresh_audience_map(entries, stored, datetime.now(UTC))


def audience_map_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience map refreshed from all landed listing pages as of the current time."""
    return _load_and_refresh_map(spark, data_dir)[1]


def audience_map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audiences that a map refresh would add, remove, rename or reprice."""
    stored, refreshed = _load_and_refresh_map(spark, data_dir)
    path = new_scratch_path(spark, "map")
    buckets = stored.buckets or get_shuffle_partitions(spark)
    return diff_audience_maps(
        stored, write_bucketed(refreshed, path, "audience_id", buckets)
    )


def run_audience_map_refresh(
    spark: SparkSession,
    *,
    payloads: str,
    stored_map: str,
    output: str,
    run_time: datetime | None = None,
    site: str = DEFAULT_SITE,
    buckets: int | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = "audience_map",
) -> None:
    """Refresh the audience map and replace the published one.

    Publishes the ``staging`` bulk-load files, the ``audience_map`` table loaded from them, and the
    ``changes``, ``failed_pages`` and ``rejected_entries`` reports. The table is bucketed so that the
    next refresh does not need to shuffle it; ``buckets`` defaults to the stored map's bucket count.
    If ``jdbc_url`` is set, the database table is also replaced.
    """
    pages = materialize(
        parse_listing_pages(read_table(spark, payloads, "landed_payloads"))
    )
    entries = explode_listing_entries(pages)
    stored = read_audience_map(spark, stored_map)
    buckets = buckets or stored.buckets or get_shuffle_partitions(spark)
    refreshed = refresh_audience_map(
        entries, stored, run_time or datetime.now(UTC), site
    )
    refreshed = refreshed.withColumn("update_ts", instant_to_ntz(col("update_ts")))
    with publish(spark, output) as release:
        release.csv("failed_pages", get_failed_responses(pages))
        release.csv("rejected_entries", rejected_entries(entries))
        write_escaped_tsv(refreshed, release.path("staging"))
        staged = read_escaped_tsv(spark, release.path("staging"), refreshed.schema)
        published = write_bucketed(
            staged, release.path("audience_map"), "audience_id", buckets
        )
        release.csv("changes", diff_audience_maps(stored, published))
        if jdbc_url:
            replace_table(
                published.rows, jdbc_url, jdbc_table, widths={"audience_type": 2}
            )
