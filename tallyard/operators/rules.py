"""Audience rules: nested AND/OR lists of behaviors, evaluated left to right without precedence.

A rule is flattened into a series-parallel graph. Each behavior is an edge between two nodes; AND
composes edges in series and OR in parallel. A profile matches the rule if the edges of its
behaviors form a path from ``START`` to ``END``. For ``a OR b AND c``, both ``a`` and ``b`` lead
from the start to node 1, and ``c`` from there to the end. Rules of any depth thus become flat rows.

A rule can also be written in conjunctive normal form (CNF), as clauses that must all be satisfied,
each by any one of its behaviors: here ``a or b`` and ``c``. If the clauses fit into a 64-bit mask,
as they nearly always do, each edge also carries a bitmask of the clauses it satisfies.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyard.functions.json_text import find_array_end, load_nested
from tallyard.functions.text import cast_if_matches

START, END = 0, -1
RULE_KEY = ("audience_id",)
MAX_CLAUSES = 63
# Unused clause bits are set in every edge's mask, so a rule is satisfied when all bits are set.
ALL_CLAUSES = -1

_LEAF_TYPE = pa.struct(
    {
        "id": pa.string(),
        "name": pa.string(),
        "source": pa.int32(),
        "target": pa.int32(),
        "clauses": pa.int64(),
    }
)

_Edge = tuple[dict, int, int]
_Junction = tuple[int, int, int]


def _parse_json(rule_json: str) -> object:
    try:
        return json.loads(rule_json)
    except RecursionError:
        return load_nested(rule_json)


def _parse_rule_items(rule_json: str | None) -> list[dict]:
    """Parse a rule's top-level items; return an empty list for a null or malformed rule."""
    try:
        items = _parse_json(rule_json)["component"]
    except (TypeError, ValueError, KeyError):
        return []
    return items if isinstance(items, list) else []


def _build_rule_graph(items: list[dict]) -> tuple[list[_Edge], list[_Junction]]:
    """Return ``(behavior, source, target)`` edges and a ``(source, junction, target)`` per AND."""
    edges, junctions = [], []
    stack = [({"component": items}, START, END)] if items else []
    while stack:
        item, source, target = stack.pop()
        if not item.get("component"):
            edges.append((item["complexAudienceBehavior"]["behavior"], source, target))
            continue
        first, *rest = item["component"]
        # Operators are left-associative, so process the items from right to left.
        for operand in reversed(rest):
            if operand.get("operator") == "AND":
                junction = len(junctions) + 1
                junctions.append((source, junction, target))
                stack.append((operand, junction, target))
                target = junction
            else:
                stack.append((operand, source, target))
        stack.append((first, source, target))
    return edges, junctions


def _build_clauses(junctions: list[_Junction]) -> list[set[tuple[int, int]]] | None:
    """Return each CNF clause as the endpoints of its edges, or None if over ``MAX_CLAUSES``."""
    clauses_between = defaultdict(lambda: [set()])

    def get_clauses(*endpoints: int) -> list[set]:
        return [clause | {endpoints} for clause in clauses_between[endpoints]]

    for source, junction, target in reversed(junctions):
        series_clauses = get_clauses(source, junction) + get_clauses(junction, target)
        clauses_between[source, target] = [
            a | b for a in clauses_between[source, target] for b in series_clauses
        ]
        if len(clauses_between[source, target]) > MAX_CLAUSES:
            return None
    return get_clauses(START, END)


def _extract_leaves(rule_json: str | None) -> list[dict]:
    """Return a rule's leaves in document order, with nodes numbered in topological order."""
    edges, junctions = _build_rule_graph(_parse_rule_items(rule_json))
    clauses, node_ids = _build_clauses(junctions), {}
    for _, source, _ in edges:
        node_ids.setdefault(source, len(node_ids))

    def build_clause_mask(*endpoints: int) -> int:
        return ~sum(
            1 << i for i, clause in enumerate(clauses) if endpoints not in clause
        )

    return [
        {
            "id": str(behavior.get("id")),
            "name": None if behavior.get("name") is None else str(behavior["name"]),
            "source": node_ids[source],
            "target": node_ids.get(target, END),
            "clauses": None if clauses is None else build_clause_mask(source, target),
        }
        for behavior, source, target in edges
    ]


def _extract_leaves_or_empty(rule_json: str | None) -> list[dict]:
    try:
        return _extract_leaves(rule_json)
    except (AttributeError, KeyError, TypeError):
        return []


def _extract_leaves_batch(rules: pa.Array) -> pa.Array:
    return pa.array(
        map(_extract_leaves_or_empty, rules.to_pylist()), pa.list_(_LEAF_TYPE)
    )


def explode_rule_leaves(
    audiences: DataFrame, rule_key: Sequence[str] = RULE_KEY
) -> DataFrame:
    """Explode each ``rule_json`` to one row per leaf; null, malformed and empty rules yield none.

    Each row has the ``rule_key`` columns, ``leaf_no`` in document order, ``behavior_id``,
    ``behavior_name``, the ``source`` and ``target`` of its edge, and a bitmask of the ``clauses``
    it satisfies, which is null if the rule has too many clauses.
    """
    leaves_udf = arrow_udf(_extract_leaves_batch, from_arrow_type(pa.list_(_LEAF_TYPE)))
    # With a non-outer explode, Spark would infer a filter that evaluates the UDF a second time.
    leaves = audiences.select(
        *rule_key, posexplode_outer(leaves_udf("rule_json"))
    ).select(
        *rule_key,
        col("pos").alias("leaf_no"),
        cast_if_matches(col("col.id"), "-?[0-9]+", "bigint").alias("behavior_id"),
        col("col.name").alias("behavior_name"),
        "col.source",
        "col.target",
        "col.clauses",
    )
    return leaves.dropna(subset="behavior_id")


def build_all_of_rule(behavior_ids: Column) -> Column:
    """Build the JSON for a rule that requires every behavior in ``behavior_ids``."""

    def build_item(behavior_id: Column, position: Column) -> Column:
        behavior = struct(behavior_id.cast("string").alias("id")).alias("behavior")
        operator = when(position > 0, "AND").alias("operator")
        return struct(operator, struct(behavior).alias("complexAudienceBehavior"))

    rule = struct(transform(behavior_ids, build_item).alias("component"))
    return to_json(rule, {"ignoreNullFields": "false"})


def add_required_behavior(rule_json: Column, behavior_id: int) -> Column:
    """Append a required, purchased behavior to a rule's top-level list, preserving all other text.

    Return null for a rule from which :func:`explode_rule_leaves` cannot parse any item.
    """
    behavior = {"behavior": {"id": str(behavior_id)}, "purchased": True}
    term = json.dumps(
        {"operator": "AND", "complexAudienceBehavior": behavior}, separators=",:"
    )

    def append_term(text: str | None) -> str | None:
        if not _extract_leaves_or_empty(text):
            return None
        end = find_array_end(text, "component")
        return f"{text[:end]},{term}{text[end:]}"

    @arrow_udf("string")
    def append_term_udf(rules: pa.Array) -> pa.Array:
        return pa.array(map(append_term, rules.to_pylist()), pa.string())

    return append_term_udf(rule_json)
