"""Streaming audience metrics computed from the behavior log and the service's audience listing."""

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from tallyard.functions.dates import (
    from_microseconds,
    format_month_label,
    truncate_to_month,
    to_microseconds,
    ntz_to_instant,
)
from tallyard.operators.circuits import match_with_start_time
from tallyard.operators.joins import Lookup, lookup_join
from tallyard.operators.partitioning import hot_values
from tallyard.operators.rules import explode_rule_leaves
from tallyard.plans.audiences.listing import (
    display_name,
    explode_listing_entries,
    parse_listing_pages,
)
from tallyard.sources.releases import (
    iter_complete_releases,
    read_current_table,
    publish,
)
from tallyard.sources.replies import ENTRY_ORDER_COLUMNS
from tallyard.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)
from tallyard.sources.tables import read_table, get_table_path
from tallyard.streaming.changelog import ChangeLog
from tallyard.streaming.runtime import (
    run_foreach_batch,
    run_upsert_stream,
    deduplicate_stream,
    read_stream,
    pre_aggregate,
)

ENTRIES_SCHEMA = "audience_id bigint, profile_id bigint, entered_ts timestamp_ntz"
# State is sharded into rule sets of about this many leaves, bounding its size even for a crawler.
RULE_SET_LEAVES = 100_000
# Each state key costs a Python call, so profiles are hashed into groups that share a key. A rule set
# has at least LEAST_GROUPS groups, or more if the first run finds over HITS_PER_GROUP hits per group.
LEAST_GROUPS, HITS_PER_GROUP = 1_024, 5_000

_HIT_COLUMNS = ["profile_id", "use_no", "first_ts"]
_FIRST_HITS_SCHEMA = "profile_id bigint, use_no bigint, first_ts bigint, is_new boolean"


def _read_valid_hits(spark: SparkSession, path: str) -> DataFrame:
    hits = read_stream(spark, path, "behavior_hits")
    return hits.dropna(subset=["profile_id", "behavior_id", "hit_ts"])


def run_stream_monthly_uniques(
    spark: SparkSession, *, hits: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain exact counts of hits and unique profiles per behavior and month.

    Spark's state store holds the counts and the IDs seen for each behavior and month.
    """
    group_keys = ["behavior_id", "ref_month"]
    month = format_month_label(truncate_to_month(col("hit_ts"))).alias("ref_month")
    exploded_ids = posexplode(array("hit_id", "profile_id")).alias("kind", "id")
    distinct_ids = deduplicate_stream(
        _read_valid_hits(spark, hits).select("behavior_id", month, exploded_ids)
    )
    counts = distinct_ids.groupBy(*group_keys).agg(
        expr("count_if(kind = 0) AS hits"),
        expr("count_if(kind = 1) AS monthly_uniques"),
    )
    return run_upsert_stream(counts, group_keys, output, "monthly_counts", every)


def _snapshot_rule_leaves(
    static_hits: DataFrame, hot_behaviors: DataFrame, audiences: str, output: str
) -> DataFrame:
    """Return the snapshot of the rule leaves, creating it on the first run.

    Each leaf has its ``rule_set``, that set's number of profile ``groups``, and ``use_no``, a
    surrogate key for the behavior and rule set. ``hot_behaviors`` holds the skewed behavior IDs
    in ``static_hits``.
    """
    spark = static_hits.sparkSession
    join_keys = ["behavior_id", "rule_set"]
    if not any(iter_complete_releases(spark, output)):
        leaves, leaf_count = materialize_with_count(
            explode_rule_leaves(read_table(spark, audiences, "audiences"))
        )
        num_rule_sets = 1 + leaf_count // RULE_SET_LEAVES
        leaves = leaves.withColumn(
            "rule_set", pmod(xxhash64("audience_id"), num_rule_sets)
        )
        surrogate_key = monotonically_increasing_id()
        key_lookup = Lookup(
            leaves.select(join_keys).distinct().withColumn("use_no", surrogate_key)
        )
        # A lookup too large to broadcast needs the hot-key scan anyway, so reuse its row count.
        hit_count = (
            static_hits.count()
            if key_lookup.is_small
            else hot_behaviors.first()["rows"]
        )
        num_groups = max(LEAST_GROUPS, hit_count // (num_rule_sets * HITS_PER_GROUP))
        with publish(spark, output) as release:
            release.table(
                "leaves",
                key_lookup.join_to(leaves, join_keys).withColumn(
                    "groups", lit(num_groups)
                ),
            )
    return read_current_table(spark, output, "leaves")


def _scope_behaviors_to_rule_sets(df: DataFrame) -> DataFrame:
    return df.drop("behavior_id").withColumnRenamed("use_no", "behavior_id")


def _update_first_hits(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> list[pd.DataFrame]:
    """Track each profile's earliest hit per behavior, and emit all of them if any changes."""
    stored_hits = np.frombuffer(
        state.get[0] if state.exists else b"", np.int64
    ).reshape(-1, len(_HIT_COLUMNS))
    incoming_hits = [
        np.column_stack([batch[name].to_numpy() for name in _HIT_COLUMNS])
        for batch in batches
    ]
    hits = np.concatenate([stored_hits, *incoming_hits])
    # The sort is stable, so a stored hit precedes its incoming duplicates.
    sort_order = np.lexsort(hits.T[::-1])
    first_indices = sort_order[
        np.append(True, np.diff(hits[sort_order, :2], axis=0).any(axis=1))
    ]
    hits = hits[first_indices]
    is_new = first_indices >= len(stored_hits)
    if not is_new.any():
        return []
    state.update((hits.tobytes(),))
    emit_mask = np.isin(hits[:, 0], hits[is_new, 0])
    return [
        pd.DataFrame(
            dict(zip(_HIT_COLUMNS, hits[emit_mask].T), is_new=is_new[emit_mask])
        )
    ]


def run_stream_audience_entries(
    spark: SparkSession,
    *,
    audiences: str,
    hits: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Add profiles to audiences as their hits arrive, with the time each first qualified.

    Only a profile's first hit on each behavior matters. An AND is satisfied at the later of its
    operands' timestamps and an OR at the earlier, so a late hit can only add an entry or make one
    earlier. The first run snapshots the rules under ``output``, and later runs reuse that snapshot.
    """
    static_hits = read_table(spark, hits, "behavior_hits")
    hit_stream = _read_valid_hits(spark, hits).withColumn(
        "first_ts", to_microseconds(col("hit_ts"))
    )
    earliest_hits = pre_aggregate(
        hit_stream, ["profile_id", "behavior_id"], first_ts="min"
    )
    with hot_values(static_hits, ["behavior_id"]) as hot_behaviors:
        leaves = _snapshot_rule_leaves(
            static_hits, hot_behaviors, audiences, f"{output}/rules"
        )
        behavior_rule_sets = leaves.select(
            "behavior_id", "rule_set", "use_no", "groups"
        ).distinct()
        rule_set_hits = lookup_join(
            earliest_hits, behavior_rule_sets, ["behavior_id"], hot_in=hot_behaviors
        )
    entries = ChangeLog(
        spark, f"{output}/entries", ENTRIES_SCHEMA, ["audience_id", "profile_id"]
    )

    def process_batch(first_hits: DataFrame, batch_id: int) -> None:
        batch_hits, rules = map(
            _scope_behaviors_to_rule_sets, (materialize(first_hits), leaves)
        )
        with hot_values(batch_hits, ["behavior_id", "profile_id"]) as batch_hot_keys:
            matches = match_with_start_time(
                batch_hits, rules, ["profile_id"], hot_in=batch_hot_keys
            )
        entered_ts = from_microseconds(col("since")).alias("entered_ts")
        entries.append(matches.select(*entries.keys, entered_ts), batch_id)

    state_key = col("rule_set") * col("groups") + pmod(xxhash64("profile_id"), "groups")
    first_hit_updates = (
        rule_set_hits.select(state_key.alias("group"), *_HIT_COLUMNS)
        .groupBy("group")
        .applyInPandasWithState(
            _update_first_hits, _FIRST_HITS_SCHEMA, "hits binary", "update", "NoTimeout"
        )
    )
    run_foreach_batch(first_hit_updates, output, process_batch, every)
    return entries.current().withColumn("entered_ts", ntz_to_instant(col("entered_ts")))


def run_stream_audience_upsert(
    spark: SparkSession, *, payloads: str, output: str, every: str | None = None
) -> DataFrame:
    """Upsert each audience's name, price and size; a late page never overwrites a newer one."""
    entries = explode_listing_entries(
        parse_listing_pages(read_stream(spark, payloads, "landed_payloads"))
    )
    version = struct(*ENTRY_ORDER_COLUMNS, display_name(), "cpm", "uniques_30d")
    latest_df = (
        entries.dropna(subset="audience_id")
        .groupBy("audience_id")
        .agg(F.max(version).alias("newest"))
        .select("audience_id", "newest.*")
        .select("audience_id", "audience_name", "cpm", "uniques_30d", "payload_id")
    )
    return run_upsert_stream(latest_df, ["audience_id"], output, "audiences", every)


def stream_monthly_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full behavior log and return monthly hits and unique profiles per behavior."""
    hits_path = get_table_path(data_dir, "behavior_hits")
    return run_stream_monthly_uniques(
        spark, hits=hits_path, output=new_scratch_path(spark, "stream")
    )


def stream_audience_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full behavior log and return when each profile entered each audience."""
    return run_stream_audience_entries(
        spark,
        audiences=get_table_path(data_dir, "audiences"),
        hits=get_table_path(data_dir, "behavior_hits"),
        output=new_scratch_path(spark, "stream"),
    )


def stream_audience_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all listing pages and return each audience's current name, price and size."""
    payloads_path = get_table_path(data_dir, "landed_payloads")
    output = new_scratch_path(spark, "stream")
    return run_stream_audience_upsert(spark, payloads=payloads_path, output=output)
