"""Near-duplicate name detection using signature blocking instead of all-pairs comparison.

Only names that share a signature are compared. Similar names are guaranteed to share one, so no
match is missed; see :mod:`tallyard.functions.name_signatures`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tallyard.functions.similarity import Texts
from tallyard.functions.text import token_sort_name
from tallyard.operators.components import connected_components
from tallyard.operators.joins import lookup_join
from tallyard.operators.keyed import latest_per_key
from tallyard.operators.name_chains import find_chain_links, find_chain_members
from tallyard.operators.name_crowds import (
    build_bucket_entries,
    find_shared_buckets,
    refine_bucket_entries,
)
from tallyard.sources.scratch import materialize, materialize_with_metrics

# Large buckets are salted into slices of this size, each compared in its own task.
SLICE_ROWS = 512
# Above this average, it is cheaper to detect dense clusters before comparing pairs.
COMPARISONS_PER_MEMBER = 20


def _is_similar(form: Column | str, other: Column | str, threshold: int) -> Column:
    def compare_batch(left_forms: pa.Array, right_forms: pa.Array) -> pa.Array:
        # A pair appears once per shared signature, so deduplicate pairs before scoring them.
        encoded = pa.concat_arrays([left_forms, right_forms]).dictionary_encode()
        indices = encoded.indices.to_numpy().reshape(2, -1)
        (left, right), pair_index = np.unique(indices, axis=1, return_inverse=True)
        texts = Texts(encoded.dictionary.to_pylist())
        total_length = texts.lengths[left] + texts.lengths[right]
        return pa.array(
            (200 * texts.common(left, right) >= threshold * total_length)[
                pair_index.ravel()
            ]
        )

    # Marked nondeterministic so the optimizer does not push this expensive UDF below cheaper steps.
    return arrow_udf(compare_batch, "boolean").asNondeterministic()(form, other)


def _compare_with_pivots(
    entries: DataFrame, forms: DataFrame, threshold: int
) -> tuple[DataFrame, bool]:
    """Return the members of each shared bucket, flagging those that match the bucket's pivot.

    Also return whether the unmatched members would require too many pairwise comparisons.
    """
    pivots = forms.select(col("id").alias("pivot_id"), col("form").alias("pivot_form"))
    members, metrics = materialize_with_metrics(
        lookup_join(
            entries,
            find_shared_buckets(entries).join(pivots, "pivot_id"),
            ["signature"],
        )
        .filter(col("id") != col("pivot_id"))
        .join(forms.select("id", "form"), "id")
        .withColumn("in_core", _is_similar("form", "pivot_form", threshold))
        .drop("pivot_form"),
        comparisons=avg(when(col("in_core"), 0).otherwise(col("size"))),
    )
    return members, (metrics["comparisons"] or 0) > COMPARISONS_PER_MEMBER


def _partition_forms(
    forms: DataFrame, components: DataFrame, threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Assign forms to parts that need no internal comparisons; also return the edges within chains.

    A form's ``part`` is its current connected component, or its chain if that is larger.
    """
    component_sizes = components.groupBy("component").agg(
        count("*").alias("component_size")
    )
    memberships = lookup_join(components, component_sizes, ["component"]).join(
        find_chain_members(forms), "id", "full"
    )
    chain = when(col("chain_size") > zeroifnull("component_size"), col("chain"))
    memberships = materialize(memberships.withColumn("chain", chain))
    part = when(col("chain").isNull(), col("component")).otherwise(xxhash64("chain"))
    chain_edges = find_chain_links(memberships.dropna(subset="chain"), threshold)
    return memberships.select("id", part.alias("part")), chain_edges


def _assign_bucket_cores(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Mark the part with the most members in each bucket as that bucket's core."""
    members = members.drop("part", "in_core").join(parts, "id", "left")
    members = materialize(members.withColumn("part", coalesce("part", "id")))
    part_sizes = members.groupBy("signature", "part").count()
    cores = latest_per_key(part_sizes, ["signature"], ["count", "part"])
    cores = cores.select("signature", col("part").alias("core"))
    in_core = col("part") == col("core")
    return lookup_join(members, cores, ["signature"]).withColumn("in_core", in_core)


def _links_beyond_cores(members: DataFrame, threshold: int) -> DataFrame:
    """Return edges from non-core members to similar members of other parts in the same bucket."""
    # Bitmask of the characters that occur an odd number of times; each edit flips one bit.
    parity = expr(
        "aggregate(split(form, ''), 0L, (bits, c) -> bits ^ shiftleft(1L, ascii(c)))"
    )
    members = members.filter(col("size") > 2).withColumns(
        {"parity": parity, "length": length("form")}
    )
    num_slices = ceil(col("size") / SLICE_ROWS)
    salted_members = members.withColumn("slice", pmod(xxhash64("id"), num_slices))
    all_slices = explode(sequence(lit(0), num_slices - 1))
    non_core_members = members.filter(~col("in_core")).withColumn("slice", all_slices)
    min_edit_distance = expr(
        "greatest(bit_count(a.parity ^ b.parity), abs(a.length - b.length))"
    )
    return (
        non_core_members.alias("a")
        .join(salted_members.alias("b").hint("merge"), ["signature", "slice"])
        .filter("a.part <> b.part AND (b.in_core OR a.id < b.id)")
        .filter(
            100 * min_edit_distance <= (100 - threshold) * expr("a.length + b.length")
        )
        .selectExpr("a.id AS a", "b.id AS b", "a.form AS a_form", "b.form AS b_form")
        .distinct()
        .filter(_is_similar("a_form", "b_form", threshold))
        .select("a", "b")
    )


def link_similar_forms(forms: DataFrame, threshold: int) -> DataFrame:
    """Return enough edges ``(a, b)`` between distinct form ids to connect all similar forms.

    A bucket's core is the set of members already known to be connected; these are not compared with
    each other. Initially it holds the members that match the pivot, the bucket's first member. If
    too many comparisons remain, dense clusters get new signatures based on the characters that
    differ, which separates dissimilar names. If that is not enough, connected components across all
    buckets merge each cluster of near-duplicates into one core, and chains of numbered names are
    linked separately and also become cores. A dense cluster thus costs about one comparison per
    member.
    """
    entries = materialize(build_bucket_entries(forms, threshold))
    members, is_expensive = _compare_with_pivots(entries, forms, threshold)
    if (
        is_expensive
        and (refined_entries := refine_bucket_entries(entries, forms, threshold))
        is not None
    ):
        members, is_expensive = _compare_with_pivots(
            materialize(refined_entries), forms, threshold
        )
    edges = members.filter("in_core").selectExpr("id AS a", "pivot_id AS b")
    members = members.withColumn("part", col("id"))
    if is_expensive:
        edges = materialize(connected_components(edges).toDF("a", "b"))
        parts, chain_edges = _partition_forms(
            forms, edges.toDF("id", "component"), threshold
        )
        members = _assign_bucket_cores(members, parts)
        edges = edges.unionByName(chain_edges)
    return edges.unionByName(_links_beyond_cores(members, threshold))


def find_duplicate_groups(
    df: DataFrame, key: str, name: str, threshold: int = 95
) -> DataFrame:
    """Cluster similar names and return each row's ``group_id`` (lowest ``key``) and ``group_size``.

    Two names match if their unrounded token-sort score is at least ``threshold``, and groups are
    the transitive closure of the matches. A name without tokens forms a singleton group.
    """
    if not 50 < threshold <= 100:
        raise ValueError(
            f"The threshold must be above 50 and at most 100, not {threshold}"
        )
    normalized_df = materialize(
        df.select(key, token_sort_name(col(name)).alias("form"))
    )
    forms = normalized_df.filter(col("form") != "").groupBy("form")
    forms = materialize(forms.agg(F.min(key).alias("id"), count("*").alias("copies")))
    components = connected_components(link_similar_forms(forms, threshold)).toDF(
        "id", "component"
    )

    duplicate_forms = materialize(
        forms.join(components, "id", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "id"))
    )
    groups = duplicate_forms.groupBy("component").agg(
        F.min("id").alias("group_id"), F.sum("copies").alias("group_size")
    )
    form_to_group = lookup_join(
        duplicate_forms.select("form", "component"), groups, ["component"]
    )
    return lookup_join(normalized_df, form_to_group, ["form"], "left").select(
        key,
        coalesce("group_id", key).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
