"""Approximate distinct counts from precomputed sketches of the behavior log.

The log is scanned once to build the sketches, and later queries read only the sketches. Theta
sketches support intersection, which AND rules require; HyperLogLog sketches are smaller but do not.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tallyard.functions.dates import truncate_to_month
from tallyard.operators.circuits import evaluate_circuit
from tallyard.operators.joins import lookup_join
from tallyard.operators.keyed import semi_join_by_key
from tallyard.operators.rules import explode_rule_leaves
from tallyard.sources.releases import read_current_table, publish
from tallyard.sources.scratch import materialize
from tallyard.sources.tables import load, read_table

# 2**13 entries: at most 64 KiB per theta sketch and 8 KiB per HyperLogLog, with about 1.1% error.
LOG_SKETCH_ENTRIES = 13


def behavior_sketches(hits: DataFrame) -> DataFrame:
    """Build a theta sketch of profile IDs for each behavior."""
    profile_hits = hits.select("behavior_id", "profile_id").dropna()
    return profile_hits.groupBy("behavior_id").agg(
        theta_sketch_agg("profile_id", LOG_SKETCH_ENTRIES).alias("sketch")
    )


def monthly_sketches(hits: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of profile IDs for each behavior and month."""
    monthly_hits = hits.select(
        "behavior_id", "profile_id", truncate_to_month(col("hit_ts")).alias("month")
    )
    return (
        monthly_hits.dropna()
        .groupBy("behavior_id", "month")
        .agg(hll_sketch_agg("profile_id", LOG_SKETCH_ENTRIES).alias("sketch"))
    )


def estimate_reach(audiences: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate each audience's reach by evaluating its rule over :func:`behavior_sketches`."""
    audience_sketch = evaluate_circuit(
        col("sketch"),
        both=theta_intersection,
        either=lambda left, right: theta_union(left, right, LOG_SKETCH_ENTRIES),
    )
    leaves = materialize(
        explode_rule_leaves(audiences).select(
            "audience_id", "behavior_id", "source", "target"
        )
    )
    estimates = (
        lookup_join(
            leaves, semi_join_by_key(sketches, leaves, "behavior_id"), ["behavior_id"]
        )
        .groupBy("audience_id")
        .agg(theta_sketch_estimate(audience_sketch).alias("reach_estimate"))
    )
    return (
        audiences.select("audience_id").join(estimates, "audience_id", "left").fillna(0)
    )


def estimate_uniques(sketches: DataFrame) -> DataFrame:
    """Estimate each behavior's unique profiles from :func:`monthly_sketches`.

    Returns one row per behavior and month, plus an overall row per behavior with period ``all``.
    """
    monthly = sketches.select(
        "behavior_id",
        substring(col("month").cast("string"), 1, 7).alias("period"),
        "sketch",
    )
    overall = sketches.groupBy("behavior_id").agg(
        lit("all").alias("period"), hll_union_agg("sketch").alias("sketch")
    )
    return monthly.unionByName(overall).select(
        "behavior_id", "period", hll_sketch_estimate("sketch").alias("uniques_estimate")
    )


def audience_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each audience's reach from one materialized sketch per behavior."""
    sketches = materialize(behavior_sketches(load(spark, data_dir, "behavior_hits")))
    return estimate_reach(load(spark, data_dir, "audiences"), sketches)


def behavior_uniques_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each behavior's monthly and overall unique profiles from materialized sketches."""
    return estimate_uniques(
        materialize(monthly_sketches(load(spark, data_dir, "behavior_hits")))
    )


def run_behavior_summaries(spark: SparkSession, *, hits: str, output: str) -> None:
    """Precompute sketches of the behavior log for later estimates.

    Publishes the ``behavior_sketches``, ``monthly_sketches`` and ``uniques`` tables.
    """
    hits_df = read_table(spark, hits, "behavior_hits")
    with publish(spark, output) as release:
        release.table("behavior_sketches", behavior_sketches(hits_df))
        monthly = release.table("monthly_sketches", monthly_sketches(hits_df))
        release.table("uniques", estimate_uniques(monthly))


def run_audience_reach_approx(
    spark: SparkSession, *, audiences: str, summaries: str, output: str
) -> None:
    """Estimate reach using only the published behavior sketches and publish the ``reach`` table."""
    sketches = read_current_table(spark, summaries, "behavior_sketches")
    with publish(spark, output) as release:
        release.table(
            "reach", estimate_reach(read_table(spark, audiences, "audiences"), sketches)
        )
