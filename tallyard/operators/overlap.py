"""Exact Jaccard set-similarity join using prefix filtering (Chaudhuri, 2006).

Each set is sorted by ascending member frequency. Two sets with enough overlap must then share a
member in their prefixes, so very frequent members generate few candidate pairs.
The prefix overlap also gives an upper bound on the full overlap, which prunes false-positive
candidates before verification. Identical sets are deduplicated and compared only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyard.operators.joins import lookup_join
from tallyard.operators.ordering import with_position
from tallyard.sources.scratch import materialize


def _min_required_overlap(
    size_col: str, min_shared: int, min_similarity: float
) -> Column:
    """Return a lower bound on the overlap between a set and any set that matches it."""
    return greatest(floor(col(size_col) * min_similarity), lit(max(min_shared, 1)))


def _build_prefixes(
    members: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return each set's prefix members, with its ``size`` and how many follow each (``behind``)."""
    frequencies = members.groupBy("member").agg(count("*").alias("uses"))
    members_with_freq = materialize(lookup_join(members, frequencies, ["member"]))
    ranked_df = with_position(members_with_freq, ["uses", "member"], ["owner"])
    min_overlap = _min_required_overlap("total", min_shared, min_similarity)
    prefixes = ranked_df.filter(
        (col("position") <= col("total") - min_overlap) & (col("uses") > 1)
    )
    return materialize(
        prefixes.selectExpr(
            "member", "owner", "total AS size", "total - position - 1 AS behind"
        )
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Return pairs of sets whose prefix overlap shows they could meet both thresholds."""
    other_prefixes = prefixes.toDF("member", "other", "other_size", "other_behind")
    is_smaller = expr("size < other_size OR (size = other_size AND owner < other)")
    has_similar_size = col("size") / col("other_size") >= min_similarity
    prefix_matches = lookup_join(prefixes, other_prefixes, ["member"]).filter(
        is_smaller & has_similar_size
    )

    # Any other shared member must follow both the last match and the prefix that ends first.
    remaining_members = F.min(least("behind", "other_behind"))
    suffix_length = _min_required_overlap("other_size", min_shared, min_similarity) - 1
    max_overlap = (count("*") + least(remaining_members, suffix_length)).alias("most")
    overlap_bounds = prefix_matches.groupBy("owner", "size", "other", "other_size").agg(
        max_overlap
    )
    may_be_similar = expr("most / (size + other_size - most)") >= min_similarity
    return overlap_bounds.filter((col("most") >= min_shared) & may_be_similar).drop(
        "most"
    )


def _find_similar_pairs(
    members: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Count ``shared`` members per candidate pair, a superset of those meeting both thresholds."""
    prefixes = _build_prefixes(members, min_shared, min_similarity)
    candidates = _generate_candidate_pairs(prefixes, min_shared, min_similarity)

    # Probe the larger set with the members of the smaller one.
    probe_members = lookup_join(members, candidates, ["owner"])
    shared_members = probe_members.join(
        members.toDF("other", "member"), ["other", "member"]
    )
    return shared_members.groupBy(candidates.columns).agg(count("*").alias("shared"))


def _with_canonical_owner(members: DataFrame) -> DataFrame:
    """Return each set's ``size`` and canonical owner (``first``), the lowest of identical sets."""
    digest = struct(*[bit_xor(xxhash64(lit(seed), "member")) for seed in range(2)])
    sets = materialize(
        members.groupBy("owner").agg(count("*").alias("size"), digest.alias("digest"))
    )
    canonical_owners = sets.groupBy("size", "digest").agg(F.min("owner").alias("first"))
    return materialize(
        lookup_join(sets, canonical_owners, ["size", "digest"]).select(
            "first", "owner", "size"
        )
    )


def find_overlapping_sets(
    members: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Find pairs of sets that meet both thresholds, given distinct ``(owner, member)`` rows.

    Each result row has ``owner`` (the lower of the two), ``other``, their ``size`` and
    ``other_size``, the number of ``shared`` members and their Jaccard ``similarity``.
    """
    members = materialize(members)
    sets = _with_canonical_owner(members).filter(col("size") >= min_shared)
    canonical_sets = sets.filter("owner = first").select("owner", "size")
    canonical_members = materialize(
        lookup_join(members, canonical_sets.select("owner"), ["owner"])
    )
    self_pairs = canonical_sets.selectExpr(
        "*", "owner AS other", "size AS other_size", "size AS shared"
    )
    pairs = materialize(
        _find_similar_pairs(canonical_members, min_shared, min_similarity).unionByName(
            self_pairs
        )
    )

    pairs = pairs.withColumnsRenamed({"owner": "first", "other": "other_first"})
    pairs = lookup_join(pairs, sets.select("first", "owner"), ["first"])
    other_sets = sets.selectExpr("first AS other_first", "owner AS other")
    pairs = lookup_join(pairs, other_sets, ["other_first"])
    pairs = pairs.filter("first <> other_first OR owner < other")
    sides = struct("owner", "size"), expr("struct(other AS owner, other_size AS size)")
    low, high = least(*sides), greatest(*sides)
    return pairs.select(
        low["owner"].alias("owner"),
        high["owner"].alias("other"),
        low["size"].alias("size"),
        high["size"].alias("other_size"),
        "shared",
        expr("shared / (size + other_size - shared)").alias("similarity"),
    ).filter((col("shared") >= min_shared) & (col("similarity") >= min_similarity))
