"""Campaign planning: select and order the audiences to book for each client."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.circuits import matching
from tallyard.operators.coverage import greedy_max_coverage
from tallyard.operators.rules import explode_rule_leaves
from tallyard.sources.releases import publish
from tallyard.sources.tables import load, read_table

DEFAULT_MAX_AUDIENCES = 20


def build_campaign_plans(
    audiences: DataFrame, hits: DataFrame, picks: int = DEFAULT_MAX_AUDIENCES
) -> DataFrame:
    """Greedily select up to ``picks`` audiences per client by incremental reach.

    ``reach_share`` is the cumulative fraction of the client's profiles covered by the audiences
    selected so far. Clients whose audiences have no members are omitted.
    """
    rule_keys = ["audience_id", "client_id"]
    members = matching(
        hits, explode_rule_leaves(audiences, rule_keys), ["profile_id"], rule_keys
    )
    sets = members.selectExpr(
        "client_id AS plan", "audience_id AS owner", "profile_id AS member"
    )
    return greedy_max_coverage(sets, picks).selectExpr(
        "plan AS client_id",
        "pick_no",
        "owner AS audience_id",
        "size AS reach",
        "gain AS added_reach",
        "reached AS total_reach",
        "reached / reachable AS reach_share",
    )


def audience_campaign_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each client's audiences by incremental reach."""
    hits = load(spark, data_dir, "behavior_hits")
    return build_campaign_plans(load(spark, data_dir, "audiences"), hits)


def run_audience_campaign_plan(
    spark: SparkSession,
    *,
    audiences: str,
    hits: str,
    output: str,
    picks: int = DEFAULT_MAX_AUDIENCES
) -> None:
    """Build a campaign plan for every client and publish the result as the CSV folder ``plans``."""
    tables = read_table(spark, audiences, "audiences"), read_table(
        spark, hits, "behavior_hits"
    )
    with publish(spark, output) as release:
        release.csv(
            "plans",
            build_campaign_plans(*tables, picks).orderBy("client_id", "pick_no"),
        )
