"""Streaming event budget totals, updated incrementally as planner records are edited."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming.state import GroupState

from tallyard.functions.dates import to_microseconds
from tallyard.functions.evaluation import coalesce_batches
from tallyard.plans.feeds.planner import (
    parse_planner_pages,
    explode_record_versions,
    parse_integer,
)
from tallyard.sources.scratch import new_scratch_path
from tallyard.sources.tables import get_table_path
from tallyard.streaming.runtime import (
    PRE_AGGREGATION_BYTES,
    KeyState,
    run_upsert_stream,
    apply_with_state_per_key,
    read_stream,
    state_groups,
)

# Field order matters: a record's versions are compared as tuples to find the latest.
_VERSION_SCHEMA = "fetched bigint, payload_id bigint, entry_no int, planning_status string, cost bigint"
_DELTAS_SCHEMA = "planning_status string, events int, cost bigint"
# Make null timestamps and payload IDs sort last in the state, matching the per-partition sort.
_NULL_DEFAULTS = {"fetched": 2**63 - 1, "payload_id": 2**63 - 1}


def _keep_latest_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop superseded versions before the shuffle, since a single record may have very many."""
    for chunk in coalesce_batches(
        batches, PRE_AGGREGATION_BYTES, lambda batch: batch.nbytes
    ):
        sorted_chunk = chunk.sort_by(
            [(name, "ascending") for name in chunk.column_names]
        )
        run_ends = pc.run_end_encode(
            sorted_chunk["record_id"].combine_chunks()
        ).run_ends
        yield from sorted_chunk.take(pc.subtract(run_ends, 1)).to_batches(10_000)


def _compute_deltas(
    _: tuple, versions: Iterable[list], state: GroupState | KeyState
) -> list[tuple]:
    """Store a record's latest version and emit deltas that add it and retract the previous one."""
    latest = tuple(max(versions))
    previous = state.getOption
    if previous and previous >= latest:
        return []
    state.update(latest)
    signed_versions = [(latest, 1), (previous, -1)] if previous else [(latest, 1)]
    return [(status, sign, sign * cost) for (*_, status, cost), sign in signed_versions]


def run_stream_planner_budget(
    spark: SparkSession, *, payloads: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain and return the event count and total cost per planning status.

    Spark's state store holds each record's latest version and the running totals.
    """
    columns = ["planning_status", "total_cost"]
    pages = parse_planner_pages(
        read_stream(spark, payloads, "landed_payloads"), columns
    )
    versions = explode_record_versions(pages, columns).select(
        "record_id",
        to_microseconds(col("fetched_ts")).alias("fetched"),
        "payload_id",
        "entry_no",
        "planning_status",
        zeroifnull(parse_integer("total_cost")).alias("cost"),
    )
    latest_versions = versions.mapInArrow(
        _keep_latest_in_partition, versions.schema
    ).fillna(_NULL_DEFAULTS)
    num_groups = state_groups(spark, payloads, output)
    totals = (
        apply_with_state_per_key(
            latest_versions,
            ["record_id"],
            _compute_deltas,
            _DELTAS_SCHEMA,
            _VERSION_SCHEMA,
            "append",
            groups=num_groups,
        )
        .groupBy("planning_status")
        .agg(F.sum("events"), F.sum(col("cost").cast("decimal(28,0)")))
        .toDF("planning_status", "event_count", "total_cost")
    )
    current_totals = run_upsert_stream(
        totals, ["planning_status"], output, "totals", every
    )
    active_totals = current_totals.filter(col("event_count") > 0)
    return active_totals.withColumn("total_cost", col("total_cost").cast("bigint"))


def stream_planner_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all planner pages and return the event count and total cost per planning status."""
    payloads_path = get_table_path(data_dir, "landed_payloads")
    return run_stream_planner_budget(
        spark, payloads=payloads_path, output=new_scratch_path(spark, "stream")
    )
