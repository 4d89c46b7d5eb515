"""Test shard assignment against recursive hash-prefix splitting, and check the output files."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id, xxhash64

from tallyard.llm import sharding
from tallyard.llm.reports import shard_manifest
from tallyard.llm.sharding import assign_shards, repartition_by_shard, write_shards
from tests.llm.support import documents
from tests.support import assert_rows, read_stored_rows


def split_recursively(rows: list[tuple], max_bytes: int, shard: int = 1) -> list[tuple]:
    """Return ``(doc_id, text, shard, shard_bytes)`` for each ``(doc_id, text, hash)`` row."""
    size = sum(len((text or "").encode()) for _, text, _ in rows)
    if size <= max_bytes or len({row[2] for row in rows}) == 1:
        return [(doc_id, text, shard, size) for doc_id, text, _ in rows]
    halves = [
        [row for row in rows if row[2] >> 64 - shard.bit_length() & 1 == bit]
        for bit in (0, 1)
    ]
    return [
        row
        for bit in (0, 1)
        for row in split_recursively(halves[bit], max_bytes, 2 * shard + bit)
    ]


def test_written_shards_match_recursive_splitting_for_edge_cases(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sharding, "SPARE_BITS", 0)
    rows = [(i, "é" * (i % 50)) for i in range(400)]
    rows += [
        (400, None),
        (401, ""),
        (None, "no id"),
        (402, "long " * 2000),
        (403, "x" * 2000),
    ]
    rows += [(404, "one row, many times")] * 200
    docs = documents(spark, rows)
    written_df = write_shards(docs, str(tmp_path / "shards"), 2000)

    hashed_rows = docs.select("doc_id", "text", xxhash64("doc_id", "text")).collect()
    expected = split_recursively(hashed_rows, 2000)
    assert_rows(written_df.select("doc_id", "text", "shard", "shard_bytes"), expected)
    assert set(written_df.columns) == {*docs.columns, "shard_bytes"}
    assert {doc_id for doc_id, _, _, size in expected if size > 2000} == {402, 404}
    file_counts = Counter(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert all(
        file_counts[f"shard={shard}"] == 1
        for *_, shard, size in expected
        if size <= 2000
    )


def test_partition_count_scales_with_shard_count(spark):
    docs = documents(spark, [(i, f"{i} " * 20) for i in range(600)])
    repartitioned_df = repartition_by_shard(assign_shards(docs, 1000), 1000)
    shard_task_pairs = (
        repartitioned_df.select("shard", spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert (
        len(shard_task_pairs) > 48
        and max(Counter(row.task for row in shard_task_pairs).values()) <= 5
    )


def test_empty_table(spark, tmp_path):
    assert_rows(write_shards(documents(spark, []), str(tmp_path / "shards")), [])


def test_manifest_lists_every_document_once(spark, tiny_dir):
    sizes = {
        row["doc_id"]: len(row["text"].encode())
        for row in read_stored_rows(tiny_dir, "documents")
    }
    expected = [
        (doc_id, 1, size, sum(sizes.values())) for doc_id, size in sizes.items()
    ]
    assert_rows(shard_manifest(spark, tiny_dir), expected)
