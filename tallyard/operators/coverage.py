"""Greedy maximum coverage for many plans at once, in far fewer passes than picks.

Selecting one set at a time would take a full pass over the members per pick. This module uses
fixed-point iteration instead, starting from a guess of the whole plan. Each pass computes every
set's marginal gain at every step of the guess, and builds the next guess from those gains. If a
guess is correct up to some step, the next is correct one step further, so the fixed point is the
greedy plan.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tallyard.operators.joins import Lookup, lookup_join
from tallyard.sources.scratch import (
    materialize,
    new_scratch_path,
    store,
    temporary_tables,
)

# Scans the candidates, sorted by step and rank, and selects the best unused set at each step.
_PICKS_EXPR = """aggregate(offers, slice(offers, 1, 0), (taken, offer) -> if(
    offer.pick_no = size(taken) + 1 AND NOT array_contains(taken.owner, offer.owner),
    concat(taken, array(offer)), taken))"""


def _first_reached(members: DataFrame, guess: DataFrame) -> DataFrame:
    """Count each set's members by the ``first`` pick covering them; ``own`` is the set's pick."""
    picks = Lookup(guess.select("plan", "owner", col("pick_no").alias("own")))
    covered = picks.join_to(members, ["plan", "owner"]).groupBy("plan", "member")
    first_picks = covered.agg(F.min("own").alias("first"))
    joined = lookup_join(members, first_picks, ["plan", "member"], "left")
    counts = joined.groupBy("plan", "owner", "first").count()
    return counts.join(picks.table, ["plan", "owner"], "left")


def _select_picks(counts: DataFrame, picks: int) -> DataFrame:
    """Select each plan's ``picks``. A set's marginal gain is not reduced by its own pick."""
    is_uncovered = expr("first IS NULL OR first >= pick_no OR first = own")
    gains = (
        counts.withColumn("pick_no", explode(sequence(lit(1), lit(picks))))
        .groupBy("plan", "owner", "pick_no")
        .agg(
            F.sum("count").alias("size"),
            F.sum(when(is_uncovered, col("count"))).alias("gain"),
        )
        .filter("gain > 0")
    )
    # The top `picks` sets per step are enough, since earlier steps use fewer sets than that.
    gain_window = Window.partitionBy("plan", "pick_no").orderBy(desc("gain"), "owner")
    top_sets = gains.withColumn("place", row_number().over(gain_window)).filter(
        col("place") <= picks
    )
    candidates = sort_array(
        collect_list(struct("pick_no", "place", "owner", "size", "gain"))
    )
    return (
        top_sets.groupBy("plan")
        .agg(candidates.alias("offers"))
        .selectExpr("plan", f"{_PICKS_EXPR} AS picks")
    )


def greedy_max_coverage(members: DataFrame, picks: int) -> DataFrame:
    """For each plan, repeatedly select the set that adds the most uncovered members.

    ``members`` has distinct, non-null rows of ``plan``, ``owner`` (the set ID) and ``member``. Ties
    go to the lowest owner. A plan stops after ``picks`` sets, or when no set adds a member. Each
    output row has the ``plan``, the 1-based ``pick_no``, the ``owner`` with its ``size`` and
    marginal ``gain``, the cumulative coverage (``reached``), and the number of distinct members
    across all of the plan's sets (``reachable``).
    """
    if picks < 1:
        raise ValueError(f"A plan needs at least one pick, not {picks}")
    members = materialize(members)
    null_int = lit(None).cast("int")
    set_sizes = (
        members.groupBy("plan", "owner")
        .count()
        .withColumns({"first": null_int, "own": null_int})
    )
    plans = materialize(_select_picks(set_sizes, picks))
    has_converged = False
    while not has_converged:
        guess = plans
        path = new_scratch_path(members.sparkSession, "plans")
        with temporary_tables(members.sparkSession):
            counts = _first_reached(members, guess.select("plan", inline("picks")))
            previous_picks = guess.selectExpr("plan", "picks.owner AS guessed")
            plans = store(
                _select_picks(counts, picks).join(previous_picks, "plan"), path
            )
        has_converged = plans.filter("picks.owner <> guessed").isEmpty()

    member_totals = members.groupBy("plan").agg(
        count_distinct("member").alias("reachable")
    )
    cumulative_gain = F.sum("gain").over(Window.partitionBy("plan").orderBy("pick_no"))
    steps = plans.select("plan", inline("picks")).drop("place")
    return steps.withColumn("reached", cumulative_gain).join(member_totals, "plan")
