"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They cut lineage and outlive any executor. Unlike a cached or checkpointed DataFrame, a written
table also gives the optimizer its true size and lets later steps read only the columns they need.
They lie in a folder that this program has made for itself, and go when it ends.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyard.sources.folders import TemporaryFolder

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it on the SparkContext for MLlib if needed.

    The setting is optional only in local mode, which falls back to a temporary folder in the
    warehouse directory that is deleted on exit.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not _LOCAL_MASTER_PATTERN.fullmatch(context.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = TemporaryFolder(
            spark, spark.conf.get("spark.sql.warehouse.dir"), "tallyard"
        ).path
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = ensure_checkpoint_folder(spark)
    app_id = spark.sparkContext.applicationId
    if (checkpoint_dir, app_id) not in _application_folders:
        app_folder = TemporaryFolder(spark, checkpoint_dir, f"tallyard-{app_id}")
        _application_folders[checkpoint_dir, app_id] = app_folder
    return _block_folder.get() or _application_folders[checkpoint_dir, app_id]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path without creating it."""
    return f"{_get_current_folder(spark).path}/{label}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a scratch folder that the caller can remove once it is no longer needed."""
    return TemporaryFolder(spark, _get_current_folder(spark).path, label)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables that this thread creates inside the block when it exits.

    DataFrames that were built inside the block cannot be used after it.
    """
    folder = create_scratch_folder(spark, "block")
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return the stored result."""
    return store(df, new_scratch_path(df.sparkSession, "table"))


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized_df, metrics["rows"]
