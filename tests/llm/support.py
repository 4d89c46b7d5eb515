"""Test corpus builders and pure Python reference implementations of the corpus operators."""

import hashlib
import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "key",
    "hash",
    "lot",
    "size",
    "label",
    "features",
    "score",
    "rank",
    "node",
    "kept",
    "copies",
    "shard",
    "slot",
    "spans",
    "matches",
    "lines",
    "position",
    "count",
    "col",
    "scan",
    "runs",
    "form",
    "cuts",
    "payload",
    "digest",
    "record_id",
    "chunk",
    "revisits",
    "first",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    lengths = rng.choices(range(2, 9), k=num_words)
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths)


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else original for i, original in enumerate(text.split())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text)`` or ``(doc_id, text, source)``, with extra columns."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return with_conflicting_columns(make_df(spark, "documents", records))


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def get_shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = tokenize(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def label_connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return each row's ID, its component's minimum ID and its degree. Edges use row indices."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if dst not in components[src]:
            for row in (merged := components[src] | components[dst]):
                components[row] = merged
    min_ids = [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
    return list(zip(ids, min_ids, degrees))


def inject_task_failures(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting half a batch."""

    def fail_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(len(batch) // 2)
                raise RuntimeError("stopped for the test")
            yield batch

    return df.repartition(2, key).mapInArrow(fail_once, df.schema)


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def find_periodic_runs(
    words: Sequence[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return ``(start, length, period)`` for each periodic run, checking every possible period."""
    vocabulary = {}
    ids = np.array([vocabulary.setdefault(word, len(vocabulary)) for word in words])
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        is_boundary = np.diff(
            ids[:-period] == ids[period:], prepend=False, append=False
        )
        spans = np.flatnonzero(is_boundary).reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_words, min_repeats * period)
        ]:
            segment = ids[start:end]
            if not any(
                (segment[:-shift] == segment[shift:]).all()
                for shift in range(1, period)
            ):
                runs.append((int(start), len(segment), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_words(words: Sequence[str], runs: Iterable[tuple]) -> list[str]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def summarize_runs(doc_id: int | None, words: Sequence[str]) -> tuple:
    runs = find_periodic_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    serialized_runs = "".join("%d,%d,%d\n" % run for run in runs)
    return (
        doc_id,
        len(runs),
        *longest_stats,
        sha256(serialized_runs),
        sha256(" ".join(remove_repeated_words(words, runs))),
    )
