"""Parquet changelog sink for streams that update rows; stream state stays in Spark's state store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyard.operators.keyed import latest_per_key
from tallyard.sources import folders


@dataclass(frozen=True)
class ChangeLog:
    """An append-only table of each micro-batch's new and updated rows, tagged with ``batch_id``.

    Reads keep the row from the latest batch for each key, so replaying a batch is idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. ``df`` must have one row per key."""
        versioned_df = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        versioned_df.write.parquet(self.path, mode="append")

    def current(self) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame before the first batch."""
        paths = [self.path] if folders.exists(self.spark, self.path) else []
        versions = self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
            *paths
        )
        return latest_per_key(versions, self.keys, ["batch_id"]).drop("batch_id")
