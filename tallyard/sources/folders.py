"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any Spark-supported storage."""

import uuid

from pyspark.sql import SparkSession

_COMPLETION_MARKER = "_COMPLETE"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under a path, which may be a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, path)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file in a folder, failing if the file already exists."""
    file_system, marker_path = _resolve_path(spark, f"{folder}/{name}")
    file_system.create(marker_path, False).close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the completion marker to signal that a folder is fully written."""
    create_marker(spark, folder, _COMPLETION_MARKER)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the marker written by :func:`mark_complete`."""
    return exists(spark, f"{folder}/{_COMPLETION_MARKER}")


class TemporaryFolder:
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._made = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)
