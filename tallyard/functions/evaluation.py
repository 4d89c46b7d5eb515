"""Helpers for controlling expression evaluation and Arrow batch sizes within a task."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Put an optimizer barrier around an expensive expression; use as a top-level ``select`` column.

    Spark otherwise inlines an expression into every downstream filter that references it, and fuses
    it with adjacent expressions into one generated method. It does neither across a generator.
    """
    return explode(array(expr))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Combine a task's Arrow batches into tables of about ``target_size`` (rows by default)."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(size_fn, buffer)) >= target_size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
