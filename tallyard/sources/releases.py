"""Atomic, versioned job outputs.

Each run writes its tables and reports to a new numbered folder under the job's output path and
writes a completion marker last. Readers only see complete folders, so an interrupted run leaves the
previous tables intact. Nothing is ever overwritten or deleted.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources import folders
from tallyard.sources.files import CsvRecords, write_csv
from tallyard.sources.scratch import store

log = logging.getLogger(__name__)

_RELEASE_NAME_PATTERN = re.compile(r"release-([0-9]{8})-\w+")


@dataclass(frozen=True)
class Release:
    """The output folder of a single run."""

    folder: str

    def path(self, name: str) -> str:
        """Return the path of a named output in this release."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so that reports need not recompute it."""
        return store(df, self.path(name))

    def csv(self, name: str, df: DataFrame, separator: str = ",") -> None:
        """Write an export or a report as delimited files with a header."""
        write_csv(df, self.path(name), separator=separator)

    def rejects(self, *inputs: CsvRecords) -> None:
        """Write the ``quarantined_records`` and ``unfit_cells`` reports for the run's CSV inputs."""
        quarantined_dfs, cast_failure_dfs = zip(
            *[(source.quarantined, source.unfit_cells) for source in inputs]
        )
        self.csv("quarantined_records", reduce(DataFrame.union, quarantined_dfs))
        self.csv("unfit_cells", reduce(DataFrame.union, cast_failure_dfs))


def _list_started_releases(spark: SparkSession, output: str) -> list[re.Match]:
    return [
        match
        for match in map(
            _RELEASE_NAME_PATTERN.fullmatch, folders.list_child_names(spark, output)
        )
        if match
    ]


@contextmanager
def publish(spark: SparkSession, output: str) -> Iterator[Release]:
    """Yield the next release of ``output`` and commit it if the block exits without error."""
    version = 1 + max(
        (int(match[1]) for match in _list_started_releases(spark, output)), default=0
    )
    release = Release(f"{output}/release-{version:08d}-{uuid.uuid4().hex[:8]}")
    yield release
    folders.mark_complete(spark, release.folder)
    log.info("Published %s", release.folder)


def iter_complete_releases(spark: SparkSession, output: str) -> Iterator[Release]:
    """Yield the complete releases of ``output``, newest first."""
    for match in reversed(_list_started_releases(spark, output)):
        release = Release(f"{output}/{match[0]}")
        if folders.is_complete(spark, release.folder):
            yield release


def get_current_path(spark: SparkSession, output: str, name: str) -> str:
    """Return the path of a named output in the latest complete release."""
    for release in iter_complete_releases(spark, output):
        return release.path(name)
    raise FileNotFoundError(f"{output} has no complete release")


def read_current_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a full-refresh table from the latest complete release."""
    return spark.read.parquet(get_current_path(spark, output, name))


def read_appended_table(
    spark: SparkSession, output: str, name: str, schema: str
) -> DataFrame:
    """Read an append-only table across all complete releases; it is empty before the first run."""
    paths = [release.path(name) for release in iter_complete_releases(spark, output)]
    return spark.read.schema(schema).parquet(*paths)
