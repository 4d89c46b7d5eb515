"""Audience membership and reach, computed by evaluating audience rules against the behavior log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from tallyard.functions.dates import (
    in_month_range,
    format_month_label,
    truncate_to_month,
)
from tallyard.operators.circuits import matching
from tallyard.operators.joins import Lookup, lookup_join
from tallyard.operators.overlap import find_overlapping_sets
from tallyard.operators.rules import add_required_behavior, explode_rule_leaves
from tallyard.plans.audiences.taxonomy import parse_name_attributes
from tallyard.plans.audiences.traffic import FIRST_MONTH, LAST_MONTH
from tallyard.sources.releases import publish
from tallyard.sources.tables import load, read_table

ANY_VISIT_BEHAVIOR_ID = 1001
REACH_GROUP_COLUMNS = ("audience_type", "testing_personalization", "vend_dscr")


def list_rule_behaviors(audiences: DataFrame) -> DataFrame:
    """List each rule's behaviors with their occurrence count and the name of the last occurrence."""
    return (
        explode_rule_leaves(audiences)
        .groupBy("audience_id", "behavior_id")
        .agg(
            max_by("behavior_name", "leaf_no").alias("behavior_name"),
            count("*").alias("uses"),
        )
    )


def members(audiences: DataFrame, hits: DataFrame) -> DataFrame:
    """Match each audience to the profiles whose full hit history satisfies its rule."""
    return matching(hits, explode_rule_leaves(audiences), ["profile_id"])


def reach(
    audiences: DataFrame,
    hits: DataFrame,
    required_behavior: int = ANY_VISIT_BEHAVIOR_ID,
) -> DataFrame:
    """Count each audience's members, both in total and restricted to ``required_behavior``."""
    profiles_with_behavior = hits.filter(col("behavior_id") == required_behavior)
    profiles_with_behavior = profiles_with_behavior.select(
        "profile_id", lit(True).alias("showed_it")
    ).distinct()
    counts = (
        lookup_join(
            members(audiences, hits),
            profiles_with_behavior,
            ["profile_id"],
            "left",
            hot_in=hits,
        )
        .groupBy("audience_id")
        .agg(count("*").alias("reach"), count("showed_it").alias("narrowed_reach"))
    )
    return audiences.select("audience_id").join(counts, "audience_id", "left").fillna(0)


def narrowed_rules(
    audiences: DataFrame, required_behavior: int = ANY_VISIT_BEHAVIOR_ID
) -> DataFrame:
    """Add ``required_behavior`` to each audience's rule, ready to send to the audience service."""
    rule = add_required_behavior(col("rule_json"), required_behavior)
    return audiences.select("audience_id", "client_id", rule.alias("rule_json"))


def count_monthly_members(
    audiences: DataFrame,
    hits: DataFrame,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Count each audience's members per month, evaluating rules against that month's hits only."""
    monthly_hits = hits.filter(in_month_range(col("hit_ts"), first_month, last_month))
    monthly_hits = monthly_hits.withColumn("month", truncate_to_month(col("hit_ts")))
    return (
        matching(monthly_hits, explode_rule_leaves(audiences), ["profile_id", "month"])
        .groupBy("audience_id", "month")
        .agg(count("*").alias("monthly_uniques"))
        .select(
            "audience_id",
            format_month_label(col("month")).alias("ref_month"),
            "monthly_uniques",
        )
    )


def compute_group_reach(
    audiences: DataFrame,
    hits: DataFrame,
    attributes: Sequence[str] = REACH_GROUP_COLUMNS,
) -> DataFrame:
    """Compute gross and deduplicated reach, grouped by attributes parsed from audience names."""
    parsed = parse_name_attributes(col("audience_name"))
    enriched = audiences.select(
        "audience_id", "rule_json", *[parsed[a].alias(a) for a in attributes]
    )
    groups = Lookup(
        enriched.groupBy(*attributes).agg(
            count("*").alias("audience_count"), F.min("audience_id").alias("group_id")
        )
    )
    # Include group_id in the rule key to avoid a join on the much larger membership table.
    rule_keys = ["audience_id", "group_id"]
    group_reach = (
        matching(
            hits,
            explode_rule_leaves(groups.join_to(enriched, attributes), rule_keys),
            ["profile_id"],
            rule_keys,
        )
        .groupBy("group_id", "profile_id")
        .count()
        .groupBy("group_id")
        .agg(F.sum("count").alias("gross_reach"), count("*").alias("net_reach"))
    )
    return groups.table.join(group_reach, "group_id", "left").drop("group_id").fillna(0)


def find_audience_overlaps(
    audiences: DataFrame,
    hits: DataFrame,
    min_shared: int = 10,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Find audience pairs that meet the minimum shared profile count and Jaccard similarity."""
    memberships = (
        members(audiences, hits)
        .select("audience_id", "profile_id")
        .toDF("owner", "member")
    )
    return find_overlapping_sets(memberships, min_shared, min_similarity).toDF(
        "audience_id", "other_id", "reach", "other_reach", "shared", "similarity"
    )


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "audiences"), load(spark, data_dir, "behavior_hits")


def audience_rule_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the behaviors referenced by each audience's nested rule."""
    return list_rule_behaviors(load(spark, data_dir, "audiences"))


def audience_narrowed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audience's rule as JSON, restricted to profiles with a visit."""
    return narrowed_rules(load(spark, data_dir, "audiences"))


def audience_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the profiles that belong to each audience."""
    return members(*_tables(spark, data_dir))


def audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each audience's profiles, both in total and restricted to those with a visit."""
    return reach(*_tables(spark, data_dir))


def audience_monthly_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each audience's unique profiles for each month of the reporting period."""
    return count_monthly_members(*_tables(spark, data_dir))


def audience_taxonomy_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross and deduplicated reach by audience type, use case and data vendor."""
    return compute_group_reach(*_tables(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of audiences whose profiles largely overlap, making one of them redundant."""
    return find_audience_overlaps(*_tables(spark, data_dir))


def run_audience_members(
    spark: SparkSession, *, audiences: str, hits: str, output: str
) -> None:
    """Rebuild the membership of all audiences and publish it as the ``members`` table."""
    audiences_df = read_table(spark, audiences, "audiences")
    with publish(spark, output) as release:
        release.table(
            "members", members(audiences_df, read_table(spark, hits, "behavior_hits"))
        )


def run_audience_reach(
    spark: SparkSession,
    *,
    audiences: str,
    hits: str,
    output: str,
    behavior: int = ANY_VISIT_BEHAVIOR_ID
) -> None:
    """Report how requiring an additional behavior would affect each audience's reach.

    Publishes the ``reach`` table and the JSON folder ``narrowed_rules``.
    """
    audiences_df = read_table(spark, audiences, "audiences")
    with publish(spark, output) as release:
        release.table(
            "reach",
            reach(audiences_df, read_table(spark, hits, "behavior_hits"), behavior),
        )
        narrowed_rules(audiences_df, behavior).write.json(
            release.path("narrowed_rules")
        )
