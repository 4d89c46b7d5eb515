"""Signature-based blocking of names, with dense clusters re-blocked on the letters that vary.

Names such as "Acme Store 481516 Unit 234200" share nearly all their letters, so they skew the
default buckets even though few of them match. A dense cluster (``crowd``) is a connected component
of names that share large buckets, so each large bucket lies within one cluster. Any
:class:`SignatureScheme` gives every matching pair in a cluster a common bucket, so the buckets
internal to that cluster can be replaced. The cheapest scheme is estimated from a sample; the choice
affects cost, but never the matches found.
"""

import itertools
import json
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit, pmod, xxhash64

from tallyard.functions.name_signatures import (
    MAX_SIGNATURES,
    SignatureScheme,
    compute_letter_dispersion,
)
from tallyard.operators.components import connected_components
from tallyard.operators.joins import Lookup, lookup_join
from tallyard.operators.partitioning import choose_task_count
from tallyard.sources.scratch import materialize, materialize_with_count

# Smaller buckets and clusters are cheap to compare without re-blocking.
LARGE_BUCKET, MIN_CROWD = 32, 256
# Approximate number of names sampled per cluster to choose its signature scheme.
NAME_SAMPLE_SIZE = 1024
# Approximate cost of one signature, measured in pairwise comparisons within a cluster.
PAIRS_PER_SIGNATURE = 2
# A letter varies within a cluster if the variance-to-mean ratio of its count is at least this.
DIFFERING_FRACTION = 0.4
SIGNATURE_BATCH_SIZE = 4096
SIGNED_NAMES_PER_TASK = 2_000, 50_000


def generate_signatures(forms: DataFrame) -> DataFrame:
    """Return an ``(id, signature)`` row per signature of ``form``, using the JSON scheme in ``signing``."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemes = batch["signing"].dictionary_encode()
            for scheme_index, scheme_json in enumerate(schemes.dictionary.to_pylist()):
                scheme_rows = batch.filter(schemes.indices.to_numpy() == scheme_index)
                for start in range(0, len(scheme_rows), SIGNATURE_BATCH_SIZE):
                    chunk = scheme_rows.slice(start, SIGNATURE_BATCH_SIZE)
                    row_indices, signatures = SignatureScheme(
                        *json.loads(scheme_json)
                    ).of(chunk["form"].to_pylist())
                    yield pa.record_batch(
                        {"id": chunk["id"].take(row_indices), "signature": signatures}
                    )

    return forms.select("id", "form", "signing").mapInArrow(
        compute_signatures, "id bigint, signature bigint"
    )


def build_bucket_entries(forms: DataFrame, threshold: int) -> DataFrame:
    """Return the signatures of each ``id`` under the default, data-independent scheme."""
    return generate_signatures(
        forms.withColumn("signing", lit(json.dumps(SignatureScheme(threshold))))
    )


def find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the ``size`` and lowest ID (``pivot_id``) of each bucket with more than one entry."""
    aggregates = count("*").alias("size"), F.min("id").alias("pivot_id")
    return entries.groupBy("signature").agg(*aggregates).filter(col("size") > 1)


def choose_signature_scheme(
    sample: list[str], cluster_size: int, base_scheme: SignatureScheme
) -> SignatureScheme | None:
    """Return the cheapest scheme for a cluster, or None unless it more than halves the cost.

    ``base_scheme`` holds the threshold and the cluster's range of name lengths. Each family of
    schemes is tried in order of increasing selectivity, for as long as the comparisons saved
    outweigh the extra signatures.
    """

    def estimate_cost(scheme: SignatureScheme) -> float:
        bucket_sizes = np.unique_counts(scheme.of(sample)[1]).counts
        num_pairs = (bucket_sizes * (bucket_sizes - 1)).sum() / 2
        return (
            PAIRS_PER_SIGNATURE * bucket_sizes.sum()
            + num_pairs * cluster_size / len(sample)
        )

    letters, dispersion = compute_letter_dispersion(sample)
    varying_letters = "".join(
        itertools.compress(letters, dispersion >= DIFFERING_FRACTION)
    )
    max_deletions = int(
        base_scheme.deletions(
            np.arange(base_scheme.shortest, base_scheme.longest + 1)
        ).max()
    )
    windows = [
        n for n in range(4, 33, 2) if math.comb(n + max_deletions, n) <= MAX_SIGNATURES
    ]
    scheme_families = (
        [base_scheme._replace(letters=letters, finer=level) for level in range(9)],
        [
            base_scheme._replace(letters=varying_letters, window=window)
            for window in windows
        ],
        [
            base_scheme._replace(letters=varying_letters, window=-window)
            for window in windows
        ],
    )
    costs = {None: estimate_cost(SignatureScheme(base_scheme.threshold)) / 2}
    for family in scheme_families:
        previous_cost = math.inf
        for scheme in family:
            if (current_cost := estimate_cost(scheme)) >= previous_cost:
                break
            costs[scheme] = previous_cost = current_cost
    return min(costs, key=costs.get)


def _get_dense_cluster_members(entries: DataFrame, forms: DataFrame) -> DataFrame:
    large_buckets = find_shared_buckets(entries).filter(col("size") > LARGE_BUCKET)
    edges = lookup_join(entries, large_buckets, ["signature"]).selectExpr(
        "id AS a", "pivot_id AS b"
    )
    clusters = connected_components(edges).toDF("id", "crowd")
    return materialize(clusters.join(forms.select("id", "form"), "id"))


def _choose_cluster_schemes(members: DataFrame, threshold: int) -> DataFrame:
    """Return the scheme (``signing``) for each cluster (``crowd``) that is worth re-blocking."""

    def choose_scheme(sample: pa.Table) -> pa.Table:
        cluster = sample.slice(0, 1).to_pylist()[0]
        base_scheme = SignatureScheme(
            threshold, cluster["shortest"], cluster["longest"]
        )
        scheme = choose_signature_scheme(
            sample["form"].to_pylist(), cluster["size"], base_scheme
        )
        result = pa.table(
            {"crowd": [cluster["crowd"]], "signing": [json.dumps(scheme)]}
        )
        return result.filter([scheme is not None])

    cluster_stats = members.groupBy("crowd").agg(
        count("*").alias("size"),
        F.min(length("form")).alias("shortest"),
        F.max(length("form")).alias("longest"),
    )
    eligible_members = lookup_join(
        members, cluster_stats.filter(col("size") >= MIN_CROWD), ["crowd"]
    )
    sampled = eligible_members.filter(
        pmod(xxhash64("form"), col("size")) < NAME_SAMPLE_SIZE
    )
    return sampled.groupBy("crowd").applyInArrow(
        choose_scheme, "crowd bigint, signing string"
    )


def refine_bucket_entries(
    entries: DataFrame, forms: DataFrame, threshold: int
) -> DataFrame | None:
    """Re-block dense clusters to reduce candidate pairs without losing any matches.

    Return the new bucket entries, or None if no cluster is worth re-blocking.
    """
    members = _get_dense_cluster_members(entries, forms)
    schemes = Lookup(_choose_cluster_schemes(members, threshold))
    if schemes.is_empty:
        return None
    members, member_count = materialize_with_count(schemes.join_to(members, ["crowd"]))
    clusters = members.select("id", "crowd")

    is_mixed = expr("count(crowd) < count(*) OR min(crowd) < max(crowd)").alias(
        "is_mixed"
    )
    buckets = entries.join(clusters, "id", "left").groupBy("signature")
    mixed_buckets = buckets.agg(is_mixed, count("*").alias("size")).filter(
        "is_mixed AND size > 1"
    )
    retained_entries = lookup_join(
        entries, mixed_buckets.select("signature"), ["signature"]
    )

    num_tasks = choose_task_count(
        forms.sparkSession, member_count, *SIGNED_NAMES_PER_TASK
    )
    new_entries = generate_signatures(members.repartition(num_tasks, "id")).join(
        clusters, "id"
    )
    cluster_signature = xxhash64("crowd", "signature").alias("signature")
    return retained_entries.unionByName(new_entries.select("id", cluster_signature))
