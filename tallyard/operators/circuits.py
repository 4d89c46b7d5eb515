"""Batch evaluation of audience rules against an event log, using ``explode_rule_leaves`` output.

Each rule is a circuit: a directed graph whose edges (wires) are labeled with behaviors. A subject,
such as a profile, matches the wires of the behaviors it has shown, and satisfies the rule if those
wires form a path from start to end. Evaluation is therefore a join on behavior followed by one
aggregation per rule and subject, whose groups are never larger than a rule. The join fans out, so
rows are partitioned by subject before the fan-out.

For nearly all rules the aggregation is a bitwise OR of clause masks. Only complex (``intricate``)
rules, which have too many clauses for a bitmask, are evaluated by graph traversal.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_size,
    bit_or,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyard.operators.joins import Lookup, lookup_join, salted_join
from tallyard.operators.partitioning import has_hot_key, choose_task_count
from tallyard.operators.rules import ALL_CLAUSES, END, RULE_KEY, START
from tallyard.sources.scratch import materialize

# Candidate filtering is worth its two extra joins once broad behaviors exceed this share of the
# joined rows.
BROAD_SHARE = 0.5
# Approximate maximum number of wires packed into one row.
BUNDLE_WIRES = 1_000
JOINED_ROWS_PER_TASK = (50_000, 500_000)

Combine = Callable[[Column, Column], Column]


def evaluate_circuit(value: Column, both: Combine, either: Combine) -> Column:
    """Aggregate the ``value`` of one rule's matched wires into the value at its end node.

    ``both`` combines values in series (AND) and ``either`` combines values in parallel (OR). The
    result is null if there is no path from start to end.
    """

    def get_node_value(visited: Column, node: Column | int) -> Column:
        values = F.filter(visited, lambda wire: wire["target"] == node)["value"]
        first = get(values, 0)
        rest = F.slice(values, 2, array_size(visited))
        return aggregate(rest, first, lambda acc, x: either(acc, x))

    def propagate(visited: Column, wire: Column) -> Column:
        is_reachable = array_contains(visited["target"], wire["source"])
        in_series = wire.withField(
            "value", both(get_node_value(visited, wire["source"]), wire["value"])
        )
        return (
            when(wire["source"] == START, array_append(visited, wire))
            .when(is_reachable, array_append(visited, in_series))
            .otherwise(visited)
        )

    wires = sort_array(collect_list(struct("source", "target", value.alias("value"))))
    end_value = aggregate(
        wires, F.slice(wires, 1, 0), propagate, lambda acc: get_node_value(acc, END)
    )
    # Most groups have no wire at the start or end node, so their traversal can be skipped.
    return when((F.min("source") == START) & (F.min("target") == END), end_value)


def _estimate_wire_sizes(
    leaves: DataFrame, hits: DataFrame, rule_keys: Sequence[str]
) -> DataFrame:
    """Return the wires of satisfiable rules with their hit counts, flagging broad behaviors.

    A rule's bottleneck is the maximum, over all its paths, of the lowest hit count on the path. A
    wire with far more hits than the bottleneck is broad; no path consists only of broad wires.
    """
    hit_counts = hits.groupBy("behavior_id").agg(count("*").alias("hits"))
    wire = struct("behavior_id", "source", "target", "clauses", "hits")
    return (
        lookup_join(leaves, hit_counts, ["behavior_id"])
        .groupBy(*rule_keys)
        .agg(
            evaluate_circuit(col("hits"), both=least, either=greatest).alias(
                "bottleneck"
            ),
            collect_list(wire).alias("wires"),
        )
        .filter(col("bottleneck").isNotNull())
        .withColumn("broad_above", col("bottleneck") * array_size("wires"))
        .select(*rule_keys, "broad_above", inline("wires"))
        .withColumn("is_broad", col("hits") > col("broad_above"))
        .drop("broad_above")
    )


def _build_wire_lookup(wires: DataFrame) -> Lookup:
    return Lookup(
        wires,
        rows=zeroifnull(F.sum("hits")),
        broad_rows=zeroifnull(F.sum(when(col("is_broad"), col("hits")))),
        intricate=count_if(col("clauses").isNull()),
    )


@dataclass(frozen=True)
class _WireJoinPlanner:
    """Strategies for joining subjects to their matched wires, partitioned for grouping by ``keys``.

    ``hits`` is the stored log, which is cheap to scan for statistics, and ``shown`` is its
    deduplicated form.
    """

    hits: DataFrame
    shown: DataFrame
    subject: Sequence[str]
    rule: Sequence[str]

    @property
    def keys(self) -> list[str]:
        """Return the grouping columns that identify a rule and subject pair."""
        return [*self.subject, "shard", *self.rule]

    def closed_wires(self, wires: Lookup, *payload_cols: str) -> DataFrame:
        """Join subjects to wires, keeping ``payload_cols``; wire metrics determine the strategy."""
        rows = wires.measured["rows"]
        broad_rows = wires.measured["broad_rows"]
        if broad_rows > BROAD_SHARE * rows:
            return self._via_candidates(
                wires.table, self._tasks(2 * (rows - broad_rows))
            )
        if wires.is_small:
            return self._via_broadcast(wires, self._tasks(rows))
        return self._via_bundles(wires.table, payload_cols, self._tasks(rows))

    def closed_intricate_wires(self, wires: Lookup) -> DataFrame:
        """Join subjects to the wires without a clause mask, keeping ``source`` and ``target``."""
        complex_wires = _build_wire_lookup(wires.table.filter(col("clauses").isNull()))
        return self.closed_wires(complex_wires, "source", "target")

    def _tasks(self, rows: int) -> int:
        return choose_task_count(self.hits.sparkSession, rows, *JOINED_ROWS_PER_TASK)

    def _via_broadcast(self, wires: Lookup, num_tasks: int) -> DataFrame:
        """Broadcast the small wire table, whose size also bounds the fan-out per subject."""
        behavior_ids = broadcast(wires.table.select("behavior_id"))
        relevant_hits = self.shown.join(
            behavior_ids, "behavior_id", "left_semi"
        ).repartition(num_tasks, *self.subject)
        return wires.join_to(relevant_hits, ["behavior_id"]).withColumn("shard", lit(0))

    def _via_bundles(
        self, wires: DataFrame, payload_cols: Sequence[str], num_tasks: int
    ) -> DataFrame:
        """Join and shuffle each behavior's wires as one array, then explode after the shuffle.

        Rules are split into enough shards to keep these arrays small. For a hot subject, such as a
        crawler, each rule gets its own shard.
        """
        (max_wires,) = wires.groupBy("behavior_id").count().agg(F.max("count")).first()
        shard = pmod(xxhash64(*self.rule), math.ceil((max_wires or 1) / BUNDLE_WIRES))
        bundles = wires.groupBy("behavior_id", shard.alias("shard")).agg(
            collect_list(struct(*self.rule, *payload_cols)).alias("wires")
        )
        joined = salted_join(self.shown, bundles, ["behavior_id"], hot_in=self.hits)

        exploded_wire = explode_outer(
            when(has_hot_key(self.hits, self.subject), col("wires"))
        )
        wire = col("wire")
        is_bundled = col("wire").isNull()
        rule_shard = xxhash64(*[wire[name] for name in self.rule])
        return (
            joined.withColumn("wire", exploded_wire)
            .withColumn("shard", when(is_bundled, col("shard")).otherwise(rule_shard))
            .withColumn("wires", when(is_bundled, col("wires")).otherwise(array(wire)))
            .repartition(num_tasks, *self.subject, "shard")
            .select(*self.shown.columns, "shard", inline("wires"))
        )

    def _via_candidates(self, wires: DataFrame, num_tasks: int) -> DataFrame:
        """Check a rule's broad wires only for subjects that match one of its selective wires.

        If many rules require one broad behavior, such as any visit, a plain join would pair every
        visitor with every such rule.
        """
        distinct_hits = materialize(self.shown)
        pair_keys = [*self.rule, *self.subject]
        matched = materialize(
            lookup_join(distinct_hits, wires.filter(~col("is_broad")), ["behavior_id"])
        )
        candidates = lookup_join(
            matched.select(*pair_keys), wires.filter("is_broad"), self.rule
        ).distinct()
        matched = matched.unionByName(
            candidates.join(distinct_hits, [*self.subject, "behavior_id"])
        )
        return matched.repartition(num_tasks, *pair_keys).withColumn("shard", lit(0))


def matching(
    hits: DataFrame,
    leaves: DataFrame,
    subject_keys: Sequence[str],
    rule_keys: Sequence[str] = RULE_KEY,
) -> DataFrame:
    """Return ``rule_keys`` and ``subject_keys`` for every rule that a subject's behaviors satisfy.

    ``hits`` has ``behavior_id`` and the ``subject_keys`` columns, such as a profile, or a profile
    and a month. Rows containing a null are dropped, and hits are deduplicated before the join.
    """
    hits = hits.select("behavior_id", *subject_keys).dropna()
    planner = _WireJoinPlanner(hits, hits.distinct(), subject_keys, rule_keys)

    def filter_satisfied(matched_wires: DataFrame, is_satisfied: Column) -> DataFrame:
        evaluated = matched_wires.groupBy(*planner.keys).agg(
            is_satisfied.alias("holds")
        )
        return evaluated.filter("holds").select(*rule_keys, *subject_keys)

    wires = _build_wire_lookup(_estimate_wire_sizes(leaves, hits, rule_keys))
    matches = filter_satisfied(
        planner.closed_wires(wires, "clauses"), bit_or("clauses") == ALL_CLAUSES
    )
    if not wires.measured["intricate"]:
        return matches
    has_path = evaluate_circuit(lit(True), both=least, either=greatest)
    return matches.union(
        filter_satisfied(planner.closed_intricate_wires(wires), has_path)
    )


def match_with_start_time(
    first_hits: DataFrame,
    leaves: DataFrame,
    subject_keys: Sequence[str],
    *,
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`matching`, adding the time each rule was first satisfied as ``since``.

    ``first_hits`` has one row per subject and behavior, with the time of the first hit in
    ``first_ts`` and an ``is_new`` flag for that time. Matches that involve no new timestamp are
    excluded. Detecting hot behaviors and subjects takes extra scans of ``first_hits``, unless
    ``hot_in`` is given to detect them from.
    """
    planner = _WireJoinPlanner(
        first_hits if hot_in is None else hot_in, first_hits, subject_keys, RULE_KEY
    )
    wires = _build_wire_lookup(_estimate_wire_sizes(leaves, first_hits, RULE_KEY))

    time_window = Window.partitionBy(*planner.keys).orderBy("first_ts", "is_new")
    preceding_rows = time_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_mask = zeroifnull(bit_or("clauses").over(preceding_rows))
    current_mask = previous_mask.bitwiseOR(col("clauses"))
    is_new = col("is_new") | bool_or("is_new").over(preceding_rows)
    matches = (
        planner.closed_wires(wires, "clauses")
        .withColumn(
            "enters",
            (previous_mask != ALL_CLAUSES) & (current_mask == ALL_CLAUSES) & is_new,
        )
        .filter("enters")
        .select(*RULE_KEY, *subject_keys, col("first_ts").alias("since"))
    )
    if not wires.measured["intricate"]:
        return matches
    # An AND is satisfied at the later of two timestamps, and an OR at the earlier.
    start_time = evaluate_circuit(col("first_ts"), both=greatest, either=least)
    complex_matches = planner.closed_intricate_wires(wires).groupBy(*planner.keys)
    complex_matches = complex_matches.agg(
        when(bool_or("is_new"), start_time).alias("since")
    )
    return matches.unionByName(complex_matches.dropna(subset="since").drop("shard"))
