"""Delete, rename and expire audiences from manually maintained request lists.

Each operation is an idempotent function of the audience table and a request list. The jobs never
modify their inputs, so an interrupted run can safely be retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyard.functions.text import parse_integer
from tallyard.operators.joins import lookup_join
from tallyard.operators.keyed import (
    find_missing_keys,
    latest_per_key,
    semi_join_by_key,
    anti_join_by_key,
    update_by_key,
)
from tallyard.operators.ordering import with_running_max
from tallyard.sources.csv_records import loaded, quarantined, read_cells
from tallyard.sources.releases import Release, publish
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load, read_table

KEY = "audience_id"
# The service stores dates as MM/dd/yyyy strings.
DEFAULT_EXPIRY = "06/01/2019"


def filter_by_list(requests: DataFrame, *list_names: str) -> DataFrame:
    """Filter requests to the given lists."""
    return requests.filter(col("list_name").isin(*list_names))


def delete(audiences: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove the audiences whose IDs appear in ``requests``."""
    return anti_join_by_key(audiences, requests, KEY)


def rename(
    audiences: DataFrame, requests: DataFrame, order_col: str = "request_id"
) -> DataFrame:
    """Apply the latest non-null ``new_name`` for each audience and set the ``renamed`` flag."""
    latest_requests = latest_per_key(
        requests.dropna(subset=[KEY, "new_name"]), [KEY], [order_col]
    )
    updates = latest_requests.select(KEY, col("new_name").alias("audience_name"))
    return update_by_key(audiences, updates, KEY, "renamed")


def expire(
    audiences: DataFrame, requests: DataFrame, expiry: str = DEFAULT_EXPIRY
) -> DataFrame:
    """Overwrite the expiration date of the requested audiences and set the ``listed`` flag."""
    updates = requests.select(KEY).distinct().withColumn("expiration_date", lit(expiry))
    return update_by_key(audiences, updates, KEY, "listed")


def apply_requests(
    audiences: DataFrame, requests: DataFrame, expiry: str = DEFAULT_EXPIRY
) -> DataFrame:
    """Apply all three request lists; deletes are permanent, so list order does not matter."""
    remaining = delete(audiences, filter_by_list(requests, "delete"))
    renamed = rename(remaining, filter_by_list(requests, "rename"))
    return expire(renamed, filter_by_list(requests, "expire"), expiry).select(
        *audiences.columns
    )


def compute_request_outcomes(audiences: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the outcome of each delete, rename and expire request, applied in submission order.

    ``outcome`` is ``not_found``, ``skipped`` (a rename without a name) or ``applied``, and
    ``name_before`` is the audience's name after all earlier renames.
    """
    requests = filter_by_list(requests, "delete", "rename", "expire")
    # Seed each audience's history with its existing row, which sorts first (null request_id).
    events = audiences.select(KEY, col("audience_name").alias("new_name")).unionByName(
        requests.select(KEY, "new_name", "request_id", "list_name"),
        allowMissingColumns=True,
    )
    is_initial_row = col("request_id").isNull()
    is_rename = col("list_name") == "rename"
    sets_name = is_initial_row | (is_rename & col("new_name").isNotNull())
    state_exprs = {
        "is_deleted": when(is_initial_row, False).when(
            col("list_name") == "delete", True
        ),
        "last_naming": when(sets_name, struct("request_id", "new_name")),
    }
    history = with_running_max(events, state_exprs, ["request_id"], [KEY])

    audience_exists = ~col("is_deleted")
    outcome = (
        when(audience_exists & is_rename & ~sets_name, "skipped")
        .when(audience_exists, "applied")
        .otherwise("not_found")
    )
    return history.filter(~is_initial_row).select(
        "request_id",
        "list_name",
        KEY,
        outcome.alias("outcome"),
        when(audience_exists, col("last_naming.new_name")).alias("name_before"),
    )


def with_parsed_ids(lines: DataFrame) -> DataFrame:
    """Parse ``id_text`` as an integer ID, accepting ``400.0`` for 400; invalid IDs become null."""
    return lines.withColumn(KEY, parse_integer(col("id_text")))


def rejected_lines(
    audiences: DataFrame, lines: DataFrame, order_col: str = "request_id"
) -> DataFrame:
    """Return the manually entered request lines that cannot be applied.

    Each list is validated independently, in ``order_col`` order. Lines have ``list_name``,
    ``id_text`` and ``new_name`` columns. The added ``reason`` is the first that applies of
    ``missing_id``, ``unreadable_id``, ``not_found`` (including when an earlier line deleted the
    audience) and ``missing_name``.
    """
    parsed = with_parsed_ids(lines.fillna("", "id_text"))
    first_deletes = (
        filter_by_list(parsed, "delete")
        .groupBy(KEY)
        .agg(F.min(order_col).alias("deleted_by"))
    )
    existing = semi_join_by_key(audiences, parsed, KEY).select(
        KEY, lit(True).alias("exists")
    )
    joined = lookup_join(
        parsed, existing.join(first_deletes, KEY, "left"), [KEY], "left"
    )
    is_already_deleted = (col("list_name") == "delete") & (
        col(order_col) > col("deleted_by")
    )
    reason = (
        when(col("id_text") == "", "missing_id")
        .when(col(KEY).isNull(), "unreadable_id")
        .when(col("exists").isNull() | is_already_deleted, "not_found")
        .when((col("list_name") == "rename") & col("new_name").isNull(), "missing_name")
    )
    return joined.select(*lines.columns, reason.alias("reason")).dropna(subset="reason")


def _tables(
    spark: SparkSession, data_dir: str, *list_names: str
) -> tuple[DataFrame, DataFrame]:
    requests = load(spark, data_dir, "audience_requests")
    return load(spark, data_dir, "audiences"), filter_by_list(requests, *list_names)


def audience_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audiences that remain after applying the delete list."""
    return delete(*_tables(spark, data_dir, "delete"))


def audience_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audiences after applying the rename list."""
    return rename(*_tables(spark, data_dir, "rename"))


def audience_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audiences after applying the expire list."""
    return expire(*_tables(spark, data_dir, "expire"))


def audience_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every delete, rename and expire request, applied in order."""
    return compute_request_outcomes(
        *_tables(spark, data_dir, "delete", "rename", "expire")
    )


def _read_request_list(
    spark: SparkSession, path: str, list_name: str, multiline: bool
) -> DataFrame:
    records = read_cells(
        spark, path, {"id_text": 1, "new_name": 3}, multiline=multiline
    )
    return materialize(with_parsed_ids(records).withColumn("list_name", lit(list_name)))


def _report_failures(
    release: Release, audiences: DataFrame, records: DataFrame
) -> None:
    requests = loaded(records)
    release.csv("quarantined_records", quarantined(records))
    release.csv("not_found", find_missing_keys(audiences, requests, KEY))
    rejected = rejected_lines(audiences, requests, "line_order")
    release.csv("rejected_lines", rejected.select("file", "id_text", "reason"))


def run_audience_delete(
    spark: SparkSession,
    *,
    audiences: str,
    ids: str,
    output: str,
    multiline: bool = False,
) -> None:
    """Delete the audiences whose IDs are in column 1 of a CSV list.

    Publishes the table ``audiences`` and the reports ``deleted``, ``not_found``,
    ``rejected_lines`` and ``quarantined_records``. With ``multiline``, fields may contain newlines.
    """
    audiences_df = read_table(spark, audiences, "audiences")
    records = _read_request_list(spark, ids, "delete", multiline)
    requests = loaded(records)
    with publish(spark, output) as release:
        release.table("audiences", delete(audiences_df, requests))
        release.csv(
            "deleted",
            semi_join_by_key(audiences_df, requests, KEY).select(KEY, "audience_name"),
        )
        _report_failures(release, audiences_df, records)


def run_audience_rename(
    spark: SparkSession,
    *,
    audiences: str,
    names: str,
    output: str,
    multiline: bool = False,
) -> None:
    """Rename audiences from a CSV list with the ID in column 1 and the new name in column 3.

    Publishes the table ``audiences`` and the reports ``former_names``, ``not_found``,
    ``rejected_lines`` and ``quarantined_records``. With ``multiline``, fields may contain newlines.
    """
    audiences_df = read_table(spark, audiences, "audiences")
    records = _read_request_list(spark, names, "rename", multiline)
    requests = loaded(records)
    result = rename(
        audiences_df.withColumn("former_name", col("audience_name")),
        requests,
        "line_order",
    )
    with publish(spark, output) as release:
        release.table("audiences", result.select(*audiences_df.columns))
        renamed = result.filter("renamed")
        release.csv("former_names", renamed.select(KEY, "former_name", "audience_name"))
        _report_failures(release, audiences_df, records)


def run_audience_expire(
    spark: SparkSession,
    *,
    audiences: str,
    ids: str,
    output: str,
    expiry: str = DEFAULT_EXPIRY,
    multiline: bool = False,
) -> None:
    """Set the expiration date of the audiences whose IDs are in column 1 of a CSV list.

    Publishes the table ``audiences`` and the reports ``former_dates``, ``not_found``,
    ``rejected_lines`` and ``quarantined_records``. With ``multiline``, fields may contain newlines.
    """
    audiences_df = read_table(spark, audiences, "audiences")
    records = _read_request_list(spark, ids, "expire", multiline)
    requests = loaded(records)
    with publish(spark, output) as release:
        release.table(
            "audiences", expire(audiences_df, requests, expiry).drop("listed")
        )
        release.csv(
            "former_dates",
            semi_join_by_key(audiences_df, requests, KEY).select(
                KEY, "expiration_date"
            ),
        )
        _report_failures(release, audiences_df, records)


def run_audience_request_outcomes(
    spark: SparkSession,
    *,
    audiences: str,
    requests: str,
    output: str,
    expiry: str = DEFAULT_EXPIRY,
) -> None:
    """Apply the delete, rename and expire lists in a single run.

    Publishes the tables ``audiences`` and ``outcomes``.
    """
    audiences_df = read_table(spark, audiences, "audiences")
    requests_df = read_table(spark, requests, "audience_requests")
    with publish(spark, output) as release:
        release.table("audiences", apply_requests(audiences_df, requests_df, expiry))
        release.table("outcomes", compute_request_outcomes(audiences_df, requests_df))
