"""Chunk-table transformations for WARC archives produced by web crawlers.

Crawlers store HTTP bodies with their transfer and content encodings intact, and often identify a
revisit's original record only by payload digest. After both transformations,
``warc.build_record_index`` and ``warc.resolve_payload_chunks`` operate on the decoded pages.
"""

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyard.llm.http_bodies import decode_record_chunks
from tallyard.llm.warc import BATCH_BYTES, CHUNK_BYTES, warc_field
from tallyard.operators.joins import lookup_join
from tallyard.sources.scratch import materialize


def link_revisits(chunks: DataFrame) -> DataFrame:
    """Give a ``WARC-Refers-To`` to each revisit that only declares the digest of its payload.

    It names the earliest sound response with that digest in any of the files; the least record id
    breaks a tie, and an undated one comes last. A revisit without such a response stays as it is,
    as do all other rows and columns. Repeated rows stay repeated, and no rows give no rows. The
    chunks are read twice, and no response's payload is shuffled.
    """
    record_type = warc_field("WARC-Type")
    record_ts = warc_field("WARC-Date").try_cast("timestamp")
    is_unlinked = (
        record_type.eqNullSafe("revisit") & warc_field("WARC-Refers-To").isNull()
    )
    is_valid_response = (record_type == "response") & col("is_last") & isnull("problem")
    records = chunks.where(is_unlinked | is_valid_response).select(
        lower(btrim(warc_field("WARC-Payload-Digest"), lit("= "))).alias("digest"),
        when(
            is_valid_response, struct(record_ts.isNull(), record_ts, "record_id")
        ).alias("response"),
        when(is_unlinked, struct("*")).alias("revisit"),
    )
    records = materialize(records)
    earliest_id = F.min("response")["record_id"].alias("target")
    digests = records.groupBy("digest").agg(
        earliest_id, count("revisit").alias("revisits")
    )
    targets = digests.where("revisits > 0").select("digest", "target").dropna()

    header = col("revisit.warc_head")
    header_fields = concat(
        btrim(header, lit("\r\n")), lit("\r\nWARC-Refers-To: "), "target"
    )
    linked_header = coalesce(concat(header_fields, lit("\r\n\r\n")), header)
    revisits = lookup_join(
        records.where(isnotnull("revisit")), targets, ["digest"], "left"
    )
    revisits = revisits.select(
        col("revisit").withField("warc_head", linked_header).alias("row")
    )
    return chunks.where(~is_unlinked).unionByName(revisits.select("row.*"))


def _decode_records(rows: Iterable[dict], chunk_bytes: int) -> Iterator[dict]:
    record_no, expected_chunk = 0, None

    def assign_record_no(row: dict) -> int:
        nonlocal record_no, expected_chunk
        record_key = row["file"], row["offset"], row["record_id"]
        record_no += (record_key, row["chunk_no"]) != expected_chunk
        expected_chunk = None if row["is_last"] else (record_key, row["chunk_no"] + 1)
        return record_no

    for _, record_rows in itertools.groupby(rows, assign_record_no):
        if (first := next(record_rows))["chunk_no"]:
            raise ValueError(
                f"The chunks of {first['record_id']} are not together in order"
            )
        record = itertools.chain([first], record_rows)
        yield from (
            decode_record_chunks(record, chunk_bytes) if first["http_head"] else record
        )


def decode_bodies(chunks: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Decode chunked, gzip, deflate, br and zstd HTTP bodies in ``warc.read_chunks`` output.

    Each body is re-chunked with new running sizes and digests, so even a highly compressed body is
    never fully loaded into memory. If decoding fails partway, the partial output is kept and
    ``problem`` is set. Headers are not updated, so the result must not be written back to WARC.

    A record's chunks must be contiguous and in read order; otherwise the job fails. An empty body
    remains one empty chunk, and records without an HTTP header are unchanged. Extra columns are
    copied from each record's first chunk. Duplicates are preserved; empty input returns no rows.
    """
    schema = chunks.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, 64) for batch in batches for i in range(0, len(batch), 64)
        )
        buffer, buffered_bytes = [], 0
        for row in _decode_records(
            (row for part in slices for row in part.to_pylist()), chunk_bytes
        ):
            buffer.append(row)
            buffered_bytes += sum(
                len(value) for value in row.values() if isinstance(value, bytes | str)
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return chunks.mapInArrow(decode_batches, schema)
