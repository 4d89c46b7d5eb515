"""Brute-force, pure Python reference implementations of the distributed operators."""

import itertools
import json
import math
import re
from collections import defaultdict
from fractions import Fraction


def lcs_length(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        diagonal = 0
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], (
                diagonal + 1 if x == y else max(row[j], row[j - 1])
            )
    return row[-1]


def similarity(a: str, b: str) -> int:
    return round(Fraction(200 * lcs_length(a, b), len(a) + len(b))) if a and b else 0


def tokens(name: str) -> list[str]:
    return sorted(token.lower() for token in re.findall(r"[^\W_]+", name))


def form(name: str | None) -> str:
    return " ".join(tokens(name or ""))


def compute_name_scores(a: str, b: str) -> tuple[int, int, int, int]:
    shorter, longer = sorted((a, b), key=len)
    windows = [
        longer[i : i + len(shorter)] for i in range(len(longer) - len(shorter) + 1)
    ]
    tokens_a = set(tokens(a))
    tokens_b = set(tokens(b))
    common = sorted(tokens_a & tokens_b)
    token_set_strings = [
        " ".join(common + sorted(diff))
        for diff in ((), tokens_a - tokens_b, tokens_b - tokens_a)
    ]
    return (
        similarity(a, b),
        max(similarity(shorter, window) for window in windows),
        similarity(form(a), form(b)),
        max(similarity(*pair) for pair in itertools.combinations(token_set_strings, 2)),
    )


def groups_of(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def duplicate_groups(names: dict[int, str | None], threshold: int = 95) -> list[tuple]:
    normalized = {key: form(name) for key, name in names.items()}

    def is_match(a: str, b: str) -> bool:
        cutoff = threshold * (len(a) + len(b))
        return (
            200 * min(len(a), len(b)) >= cutoff > 0 and 200 * lcs_length(a, b) >= cutoff
        )

    edges = [
        (a, b)
        for a, b in itertools.combinations(normalized, 2)
        if is_match(normalized[a], normalized[b])
    ]
    return [
        (key, min(group), len(group))
        for key, group in groups_of(normalized, edges).items()
    ]


def find_nearest_neighbors(points: dict[int, list[float]], k: int = 5) -> list[tuple]:
    rows = []
    for point_id, point in points.items():
        candidates = [
            (math.sqrt(sum((x - y) ** 2 for x, y in zip(point, vector))), neighbor_id)
            for neighbor_id, vector in points.items()
            if neighbor_id != point_id
        ]
        rows += [
            (point_id, rank, neighbor_id, d)
            for rank, (d, neighbor_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows


def parse_rule_items(rule_json: str | None) -> list[dict]:
    try:
        return json.loads(rule_json)["component"] or []
    except (TypeError, ValueError, KeyError):
        return []


def _compute_entry_times(items: list[dict], first_hits: dict) -> dict:
    result = {}
    for item in items:
        if item.get("component"):
            item_times = _compute_entry_times(item["component"], first_hits)
        else:
            item_times = first_hits.get(
                int(item["complexAudienceBehavior"]["behavior"]["id"]), {}
            )
        if item["operator"] == "AND":
            result = {
                profile: max(ts, item_times[profile])
                for profile, ts in result.items()
                if profile in item_times
            }
        else:
            result |= {
                profile: min(ts, result.get(profile, ts))
                for profile, ts in item_times.items()
            }
    return result


def compute_audience_entries(
    audiences: list[dict], hits: list[dict], timed: bool = False
) -> dict:
    """Map each audience to its members and their entry timestamps (0 unless ``timed``)."""
    first_hits = defaultdict(dict)
    for hit in hits:
        profile = hit["profile_id"]
        ts = hit["hit_ts"] if timed else 0
        if profile is not None and ts is not None:
            first_seen = first_hits[hit["behavior_id"]]
            first_seen[profile] = min(ts, first_seen.get(profile, ts))
    return {
        a["audience_id"]: _compute_entry_times(
            parse_rule_items(a["rule_json"]), first_hits
        )
        for a in audiences
    }
