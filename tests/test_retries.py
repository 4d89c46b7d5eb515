"""Check that results are unchanged when tasks fail midway and are retried, as on executor loss."""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyard.operators import joins, sampling
from tallyard.operators.ordering import with_position
from tallyard.sources.releases import read_current_table, publish
from tallyard.sources.scratch import materialize_with_count
from tests.support import assert_rows

NUM_ROWS = 3_000


@pytest.fixture
def numbers(spark) -> DataFrame:
    return spark.range(NUM_ROWS, numPartitions=3)


@pytest.fixture
def unreliable(numbers) -> DataFrame:
    """Return `numbers` through tasks that emit half a batch and fail on their first attempt."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(len(batch) // 2)
                raise RuntimeError("stopped for the test")
            yield batch

    return numbers.mapInArrow(fail_first_attempt, numbers.schema)


def test_materialize_and_publish_write_and_count_rows_exactly_once(
    spark, unreliable, tmp_path
):
    materialized_df, count = materialize_with_count(unreliable)
    with publish(spark, str(tmp_path)) as release:
        release.table("numbers", unreliable)
    assert count == NUM_ROWS
    assert_rows(materialized_df, zip(range(NUM_ROWS)))
    assert_rows(
        read_current_table(spark, str(tmp_path), "numbers"), zip(range(NUM_ROWS))
    )


def test_positions_have_no_gaps_or_duplicates(unreliable, many_partitions):
    assert_rows(
        with_position(unreliable, ["id"]), [(i, i, NUM_ROWS) for i in range(NUM_ROWS)]
    )


def test_salted_join_does_not_drop_or_duplicate_rows(spark, unreliable):
    large_df = unreliable.withColumn("key", col("id") % 2)
    joined_df = joins.salted_join(large_df, spark.range(2).toDF("key"), ["key"])
    assert_rows(joined_df, [(i % 2, i) for i in range(NUM_ROWS)])


def test_random_split_is_deterministic_across_retries(numbers, unreliable):
    def assign_split(df: DataFrame) -> DataFrame:
        return df.select(
            "id", sampling.split_label(df, ["id"], Fraction(3, 10), seed=0)
        )

    assert_rows(assign_split(unreliable), assign_split(numbers).collect())
