"""Split large WARC files at record boundaries so that multiple tasks can read one file.

A task that starts mid-file cannot reliably find the next record boundary, because a payload may
itself be an archive. Each split is therefore scanned from a candidate boundary, which is accepted
only if the previous split ends exactly there. Other splits are rescanned from the corrected offset.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    zeroifnull,
)

from tallyard.llm.warc_format import find_split_bounds
from tallyard.operators.partitioning import choose_task_count
from tallyard.sources.scratch import materialize_with_metrics


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Convert a fully qualified Spark path to an Arrow filesystem and path."""
    scheme, location = path.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def spread(splits: DataFrame, num_splits: int) -> DataFrame:
    """Repartition splits evenly, since Spark would otherwise process them in a single task."""
    num_tasks = choose_task_count(splits.sparkSession, num_splits, 1, 1)
    return splits.repartitionByRange(num_tasks, "file", "stop")


def _scan_split_bounds(splits: DataFrame) -> DataFrame:
    """Add the offset of each split's ``first`` record and the ``end`` offset of its last record."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            file_system, path = resolve_filesystem(split["file"])
            with file_system.open_input_file(path) as file:
                first, end = find_split_bounds(file, split["start"], split["stop"])
            yield pa.RecordBatch.from_pylist([split | {"first": first, "end": end}])

    return splits.mapInArrow(
        scan_batches, f"{splits.schema.toDDL()}, first bigint, end bigint"
    )


def _align_split_starts(candidates: DataFrame, num_splits: int) -> DataFrame:
    """Align each split's ``start`` with the offset a sequential read of the file would reach."""
    preceding = (
        Window.partitionBy("file")
        .orderBy("stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_start = zeroifnull(F.max("end").over(preceding))
    # A split that lies entirely within an earlier record has nothing to read.
    is_aligned = expr("due IN (start, first) OR (due >= stop AND due >= end)")
    aligned_exprs = "file", "due AS start", "stop"
    scanned = _scan_split_bounds(spread(candidates, num_splits))
    while True:
        splits, metrics = materialize_with_metrics(
            scanned.withColumn("due", expected_start), open=count_if(~is_aligned)
        )
        if not metrics["open"]:
            return spread(
                splits.filter("due < stop").selectExpr(*aligned_exprs), num_splits
            )
        to_rescan = spread(
            splits.filter(~is_aligned).selectExpr(*aligned_exprs), metrics["open"]
        )
        scanned = (
            splits.filter(is_aligned)
            .drop("due")
            .unionByName(_scan_split_bounds(to_rescan))
        )


def plan_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Divide each ``file`` whose ``length`` exceeds ``split_bytes`` into splits of about that size.

    A split contains the records that begin in [``start``, ``stop``), so every record belongs to
    exactly one split. Files that need splitting are scanned eagerly; the others are not opened.
    """
    is_large = col("length") > split_bytes
    unsplit_files = files.filter(~is_large).selectExpr(
        "file", "0L AS start", "length AS stop"
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    candidates = files.filter(is_large).select("file", explode(starts).alias("start"))
    if num_splits := candidates.count():
        return unsplit_files.union(
            _align_split_starts(
                candidates.withColumn("stop", col("start") + split_bytes), num_splits
            )
        )
    return unsplit_files
