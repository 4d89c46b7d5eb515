"""Helpers for reading landing directories as streams and running queries until caught up."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyard.functions.evaluation import coalesce_batches
from tallyard.operators.partitioning import get_shuffle_partitions
from tallyard.sources import folders
from tallyard.sources.scratch import temporary_tables
from tallyard.sources.tables import SCHEMAS
from tallyard.streaming.changelog import ChangeLog

# Cap the micro-batch size so that a failure while processing a backlog loses little work.
FILES_PER_BATCH = 4_000
# Bytes a task pre-aggregates at a time; the aggregation needs many times this much memory.
PRE_AGGREGATION_BYTES = 8 * 2**20
# Input bytes per shared state group. This much input holds at most a few hundred keys.
BYTES_PER_GROUP = 16 * 2**10
# Lower bounds that give an initially small stream room to grow and keep its tasks balanced.
LEAST_GROUPS, GROUPS_PER_TASK = 1_024, 16

# Late rows are never dropped, so state never expires and belongs on disk rather than on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This check catches watermark issues in chained stateful operators; we use no watermarks.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def read_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream the Parquet files at ``path`` using the schema of a standard table."""
    if folders.is_file(spark, path):
        # The file source only accepts a directory or a glob; this glob matches just the file.
        path += "{,}"
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    return reader.parquet(path)


def pre_aggregate(
    stream: DataFrame, keys: Sequence[str], **aggregations: str
) -> DataFrame:
    """Partially aggregate rows by ``keys`` within each task, using ``sum`` or ``min`` per column.

    Stateful operators other than aggregations have no map-side combine, so a hot key would
    overload one task. The output is sorted because state store lookups are faster for adjacent
    keys than for random ones.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(
            batches, PRE_AGGREGATION_BYTES, lambda batch: batch.nbytes
        ):
            aggregated = chunk.group_by(keys, use_threads=False).aggregate(
                list(aggregations.items())
            )
            yield from aggregated.rename_columns([*keys, *aggregations]).sort_by(
                keys[0]
            ).to_batches(10_000)

    projected_df = stream.select(*keys, *aggregations)
    return projected_df.mapInArrow(aggregate_batches, projected_df.schema)


def deduplicate_stream(stream: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deduplicate a stream on ``keys``, or on all columns, however late the duplicates arrive."""
    return pre_aggregate(stream, stream.columns).dropDuplicates(keys)


def state_groups(spark: SparkSession, path: str, output: str) -> int | None:
    """Return the group count for :func:`apply_with_state_per_key`, or None for per-key state.

    A key must always hash to the same group, so the first run derives the count from the input
    size at ``path`` and persists it under ``output``.
    """
    marker_dir = f"{output}/state_groups"
    if not (
        folders.list_child_names(spark, marker_dir)
        or folders.exists(spark, f"{output}/checkpoint")
    ):
        min_groups = max(LEAST_GROUPS, GROUPS_PER_TASK * get_shuffle_partitions(spark))
        groups = max(
            min_groups, folders.get_total_bytes(spark, path) // BYTES_PER_GROUP
        )
        folders.create_marker(spark, marker_dir, str(groups))
    return next(
        (
            int(name)
            for name in folders.list_child_names(spark, marker_dir)
            if name.isdigit()
        ),
        None,
    )


@dataclass
class KeyState:
    """A single key's entry in a shared state, with accessors that mirror Spark's ``GroupState``."""

    getOption: tuple | None

    def update(self, values: tuple) -> None:
        """Replace the key's state values."""
        self.getOption = values


def _group_rows_by_key(batch: pd.DataFrame, width: int) -> dict[tuple, list[list]]:
    """Group row values by key. Each row starts with its group ID and ``width`` key columns."""
    rows_by_key = defaultdict(list)
    for _, *row in batch.to_numpy(object).tolist():
        rows_by_key[tuple(row[:width])].append(row[width:])
    return rows_by_key


def apply_with_state_per_key(
    stream: DataFrame,
    keys: Sequence[str],
    update_fn: Callable[[tuple, Iterable[list], GroupState | KeyState], list[tuple]],
    output_schema: str,
    state_schema: str,
    mode: str = "update",
    *,
    groups: int | None = None,
) -> DataFrame:
    """Apply a stateful function per key using Spark's state store. State size must be bounded.

    For each key in a batch, ``update_fn`` receives the key, the non-key values of its rows and its
    state, and returns rows matching ``output_schema``. The output can be aggregated further if
    ``mode`` is ``append``.

    Each state store entry costs a pandas call, which is far slower than ``update_fn`` itself. If
    ``groups`` is set, keys are hashed into that many shared entries. A key's rows may then span
    several ``update_fn`` calls, and ``update`` mode emits only the last call's output. Numeric
    columns must not contain nulls, or pandas would cast the whole group's values to floats and
    lose precision.
    """
    output_columns = StructType.fromDDL(output_schema).names
    width = len(keys)

    def apply_to_key(
        key: tuple, batches: Iterable[pd.DataFrame], key_state: GroupState
    ) -> list[pd.DataFrame]:
        rows = (
            row[width:] for batch in batches for row in batch.to_numpy(object).tolist()
        )
        output_rows = update_fn(key, rows, key_state)
        return (
            [pd.DataFrame(output_rows, columns=output_columns)] if output_rows else []
        )

    def apply_to_group(
        _: tuple, batches: Iterable[pd.DataFrame], group_state: GroupState
    ) -> list[pd.DataFrame]:
        stored_states = {
            row[:width]: row[width:] for row in zip(*(group_state.getOption or ()))
        }
        states = dict(stored_states)
        output_by_key = defaultdict(list)
        for batch in batches:
            for key, rows in _group_rows_by_key(batch, width).items():
                key_state = KeyState(states.get(key))
                previous_output = output_by_key[key] if mode == "append" else []
                output_by_key[key] = previous_output + update_fn(key, rows, key_state)
                if key_state.getOption is not None:
                    states[key] = key_state.getOption
        if states != stored_states:
            columns = zip(*(key + values for key, values in states.items()))
            group_state.update(tuple(map(list, columns)))
        rows = [row for key_rows in output_by_key.values() for row in key_rows]
        return [pd.DataFrame(rows, columns=output_columns)] if rows else []

    keyed_df = stream.select(*keys, *stream.drop(*keys).columns)
    if groups is None:
        return keyed_df.groupBy(*keys).applyInPandasWithState(
            apply_to_key, output_schema, state_schema, mode, "NoTimeout"
        )
    # Shared state is columnar: one array for each key column and each state column.
    fields = [*keyed_df.schema[:width], *StructType.fromDDL(state_schema)]
    group_schema = StructType(
        [StructField(field.name, ArrayType(field.dataType)) for field in fields]
    )
    grouped = keyed_df.select(
        pmod(xxhash64(*keys), groups).alias("_group"), "*"
    ).groupBy("_group")
    return grouped.applyInPandasWithState(
        apply_to_group, output_schema, group_schema, mode, "NoTimeout"
    )


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> None:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = writer.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    )
    # A query copies the session config on start, so the session can be restored right afterwards.
    unset_keys = [
        name for name in STATE_STORE_CONFIG if spark.conf.get(name, None) is None
    ]
    try:
        for name in unset_keys:
            spark.conf.set(name, STATE_STORE_CONFIG[name])
        query = writer.start()
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
    query.awaitTermination()


def run_foreach_batch(
    stream: DataFrame,
    output: str,
    batch_fn: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Call ``batch_fn`` on each micro-batch's new or updated rows until all files are processed.

    Progress is checkpointed in ``<output>/checkpoint``. After a restart, the incomplete batch is
    replayed with the same batch ID and the same rows.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    _run_available_now(stream.sparkSession, writer, output, every)


def run_upsert_stream(
    stream: DataFrame, keys: Sequence[str], output: str, name: str, every: str | None
) -> DataFrame:
    """Append updated rows to the changelog ``<output>/<name>`` and return the latest row per key."""
    changelog = ChangeLog(
        stream.sparkSession, f"{output}/{name}", stream.schema.toDDL(), keys
    )
    run_foreach_batch(stream, output, changelog.append, every)
    return changelog.current()


def run_append_stream(
    stream: DataFrame, output: str, name: str, every: str | None
) -> DataFrame:
    """Append each row exactly once to the Parquet table ``<output>/<name>`` and return the table."""
    spark = stream.sparkSession
    path = f"{output}/{name}"
    _run_available_now(
        spark, stream.writeStream.format("parquet").option("path", path), output, every
    )
    return spark.read.schema(stream.schema).parquet(path)
