"""Traverse linked chains of arbitrary length, such as the pagination tokens of a download."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    lit,
    map_from_entries,
    map_keys,
    struct,
    when,
)

from tallyard.operators.joins import Lookup, salted_join
from tallyard.sources.scratch import materialize, materialize_with_metrics

# Chains with at most this many links are collected into a single row for traversal.
SHORT_CHAIN = 1_000


def _traverse_in_group(links: DataFrame, by: str, start: str) -> DataFrame:
    def visit_next(visited: Column, _: Column) -> Column:
        next_node = col("next_of")[element_at(visited, -1)]
        is_unvisited = next_node.isNotNull() & ~array_contains(visited, next_node)
        return when(is_unvisited, array_append(visited, next_node)).otherwise(visited)

    successor_map = map_from_entries(collect_list(struct("node", "next"))).alias(
        "next_of"
    )
    visited = aggregate(map_keys("next_of"), array(lit(start)), visit_next)
    return (
        links.groupBy(by).agg(successor_map).select(by, explode(visited).alias("node"))
    )


def _traverse_by_pointer_jumping(links: DataFrame, by: str, start: str) -> DataFrame:
    """Find reachable nodes by doubling each pointer's hop distance until no new node is reached."""
    state = links.select(by, "node", "next", (col("node") == start).alias("is_reached"))
    reached_count = None
    while True:
        state, metrics = materialize_with_metrics(state, reached=count_if("is_reached"))
        if metrics["reached"] == reached_count:
            return state.filter("is_reached").select(by, "node")
        reached_count = metrics["reached"]
        reached_targets = (
            state.filter("is_reached").select(by, "next", lit(True)).distinct()
        )
        successors = state.select(by, "node", "next").toDF(by, "next", "after_next")
        # Salt the join: the key skews as pointers converge on the chain's end or its cycle.
        state = (
            salted_join(state, successors, [by, "next"], "left")
            .join(reached_targets.toDF(by, "node", "arrives"), [by, "node"], "left")
            .select(by, "node", "after_next", coalesce("arrives", "is_reached"))
            .toDF(by, "node", "next", "is_reached")
        )


def filter_reachable_links(links: DataFrame, by: str, start: str) -> DataFrame:
    """Return the rows that are reachable from each chain's ``start`` node.

    ``links`` has one row per chain (``by``) and ``node``, with the ``next`` node or null. Traversal
    stops at a null, a node without a row, or an already visited node. Long chains take a
    logarithmic number of joins and are never collected into a single row.
    """
    links = materialize(links)
    long_chains = Lookup(links.groupBy(by).count().filter(col("count") > SHORT_CHAIN))
    flagged_links = long_chains.join_to(links, [by], "left")
    is_long = col("count").isNotNull()
    visited = _traverse_in_group(flagged_links.filter(~is_long), by, start)
    if not long_chains.is_empty:
        visited = visited.unionByName(
            _traverse_by_pointer_jumping(flagged_links.filter(is_long), by, start)
        )
    return links.join(visited, [by, "node"], "left_semi")
