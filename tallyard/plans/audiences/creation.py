"""Bulk audience creation. Each new audience requires all the behaviors listed in its request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from tallyard.operators.keyed import anti_join_by_key
from tallyard.operators.ordering import with_position
from tallyard.operators.rules import build_all_of_rule
from tallyard.plans.audiences.upkeep import filter_by_list
from tallyard.sources import folders
from tallyard.sources.releases import read_appended_table, publish
from tallyard.sources.tables import load, read_table

CREATED_SCHEMA = """
    request_id bigint, audience_id bigint, client_id bigint, audience_name string,
    overlap_only boolean, generate_apr boolean, rule_json string, added_to string"""


def _judged(requests: DataFrame) -> DataFrame:
    reason = (
        when(col("client_id").isNull(), "no client")
        .when(zeroifnull(length("new_name")) == 0, "no name")
        .when(zeroifnull(array_size("behavior_ids")) == 0, "no behaviors")
        .when(exists("behavior_ids", isnull), "null behavior")
    )
    return filter_by_list(requests, "create").withColumn("reason", reason)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the create requests that fail validation, with the rejection reason."""
    return _judged(requests).dropna(subset="reason").select("request_id", "reason")


def create(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """Create one audience per valid request, with sequential IDs after the highest ``existing`` ID."""
    valid_requests = _judged(requests).filter(col("reason").isNull())
    valid_requests = valid_requests.select(
        "request_id", "client_id", "new_name", "behavior_ids"
    )
    max_id = existing.agg(zeroifnull(F.max("audience_id"))).scalar()
    return with_position(valid_requests, ["request_id"]).select(
        "request_id",
        (max_id + 1 + col("position")).alias("audience_id"),
        "client_id",
        col("new_name").alias("audience_name"),
        lit(True).alias("overlap_only"),
        lit(False).alias("generate_apr"),
        build_all_of_rule(col("behavior_ids")).alias("rule_json"),
    )


def audience_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audiences requested in the create list, with new IDs and generated rules."""
    return create(
        load(spark, data_dir, "audience_requests"), load(spark, data_dir, "audiences")
    )


def run_audience_create(
    spark: SparkSession, *, audiences: str, requests: str, output: str
) -> None:
    """Create the requested audiences, skipping those created by a previous run.

    Publishes the ``audiences`` table, appends to the ``created`` table and writes the
    ``rejected_requests`` report. ``created`` records each request's ID and the input path that its
    audience was added to. A rerun on the same input includes that audience again. Any other input
    is treated as a newer snapshot of the table, so an audience missing from it stays deleted.
    """
    audiences_df = read_table(spark, audiences, "audiences")
    input_path = folders.qualify_path(spark, audiences)
    requests_df = read_table(spark, requests, "audience_requests")
    history_df = read_appended_table(spark, output, "created", CREATED_SCHEMA)
    used_ids = audiences_df.select("audience_id").unionByName(
        history_df.select("audience_id")
    )
    with publish(spark, output) as release:
        created_df = create(
            anti_join_by_key(requests_df, history_df, "request_id"), used_ids
        )
        created_df = release.table(
            "created", created_df.withColumn("added_to", lit(input_path))
        )
        inserts_df = history_df.filter(col("added_to") == input_path).unionByName(
            created_df
        )
        inserts_df = anti_join_by_key(inserts_df, audiences_df, "audience_id")
        combined_df = audiences_df.unionByName(inserts_df, allowMissingColumns=True)
        release.table("audiences", combined_df.select(*audiences_df.columns))
        release.csv("rejected_requests", rejected_requests(requests_df))
