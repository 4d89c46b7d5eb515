"""Read and write WARC archives as a table of chunks, so no task has to buffer a whole record.

Each row has a ``record_id``, a zero-based ``chunk_no``, an ``is_last`` flag, the record's raw
``warc_head`` and ``http_head`` headers, and one ``chunk`` of its payload. An empty payload is
represented by a single empty chunk.

Spark's built-in readers return only whole files or whole lines, so tasks stream the archives
through Arrow filesystems: a directory mounted on every node, HDFS, S3, GCS or Azure.
"""

import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyard.llm.tables import TextLookup
from tallyard.llm.warc_format import field_pattern, parse_chunks, write_records
from tallyard.llm.warc_splits import resolve_filesystem, spread, plan_splits
from tallyard.operators.joins import lookup_join
from tallyard.sources import folders
from tallyard.sources.scratch import materialize, materialize_with_count, store

CHUNK_BYTES = 2**20
# Approximate size of the record batches that a read task passes to Spark.
BATCH_BYTES = 2**23
# Larger archives are split across several tasks. Crawlers commonly roll over files at about 1 GB.
SPLIT_BYTES = 2**31
# Smaller payloads take less space than the revisit header fields that would reference them.
MIN_REVISIT_BYTES = 100

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_WRITE_COLUMNS = "record_id", "chunk_no", "is_last", "warc_head", "http_head", "chunk"
_READ_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "chunk": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "problem": pa.string(),
    }
)


def warc_field(name: str) -> Column:
    """Extract a field such as ``WARC-Target-URI`` from ``warc_head``, or null if it is absent."""
    return nullif(regexp_extract("warc_head", field_pattern(name), 1), lit(""))


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block, omitting null fields."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_captures(pages: DataFrame) -> DataFrame:
    """Add a payload ``digest`` and a deterministic ``record_id`` to each page."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    url = coalesce(nullif(make_valid_utf8("url"), lit("")), lit("about:blank"))
    for whitespace in " \t\r\n":
        url = replace(url, lit(whitespace), lit(quote(whitespace)))
    hashed = pages.select(
        col("page_id").cast("bigint"),
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    row_hash = md5(concat_ws(" ", "digest", "url", "page_id"))
    uuid_substitution = (
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
    return hashed.withColumn("record_id", regexp_replace(row_hash, *uuid_substitution))


def _assign_revisit_targets(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``revisits``, the record ID that a capture duplicates, shuffling only the digests."""
    eligible = captures.where(octet_length("payload") >= min_bytes)
    digests = materialize(eligible.select("digest", "page_id", "record_id"))
    first_capture = F.min(struct(isnull("page_id"), "page_id", "record_id")).alias(
        "first"
    )
    duplicates = (
        digests.groupBy("digest")
        .agg(first_capture, count("*").alias("pages"))
        .where("pages > 1")
    )
    originals = duplicates.selectExpr(
        "digest", "first.page_id AS first_id", "first.record_id AS first"
    )
    joined = TextLookup(originals).join_to(captures, ["digest"], "left", hot_in=digests)
    return joined.withColumn("revisits", expr("if(page_id <=> first_id, NULL, first)"))


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a WARC record, split into chunks.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID
    becomes a ``response``, and the others become ``revisit`` records with no payload.

    Null HTML is treated as an empty payload, and payloads are never truncated. A null or empty URL
    becomes ``about:blank``, and whitespace in URLs is percent-encoded. Null IDs sort last. Rows
    tied for the smallest ID are all responses, and duplicate rows produce duplicate records. Other
    columns are ignored, and empty input returns no rows. The input is scanned twice.
    """
    payload_bytes = octet_length("payload")
    revisit_target = col("revisits")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    stored_bytes = when(revisit_target.isNull(), payload_bytes).otherwise(0)
    warc_fields = {
        "WARC-Type": when(revisit_target.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Refers-To": revisit_target,
        "WARC-Profile": when(revisit_target.isNotNull(), _IDENTICAL_PAYLOAD_PROFILE),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header) + stored_bytes,
    }
    records = _assign_revisit_targets(_build_captures(pages), min_revisit_bytes).select(
        "record_id",
        _build_header("WARC/1.1", warc_fields).alias("warc_head"),
        http_header.cast("binary").alias("http_head"),
        when(revisit_target.isNull(), col("payload")).otherwise(b"").alias("payload"),
        floor(greatest(stored_bytes - 1, lit(0)) / chunk_bytes)
        .cast("int")
        .alias("last_no"),
    )
    chunk = substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return (
        records.withColumn("chunk_no", explode(sequence(lit(0), "last_no")))
        .withColumns({"is_last": col("chunk_no") == col("last_no"), "chunk": chunk})
        .select(*_WRITE_COLUMNS)
    )


def repartition_by_record(chunks: DataFrame, num_partitions: int) -> DataFrame:
    """Deal chunks in any order into that many partitions, with each record's together in order."""
    deduplicated = chunks.dropDuplicates(["record_id", "chunk_no"])
    return deduplicated.repartition(num_partitions, "record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )


def write_archives(chunks: DataFrame, path: str) -> DataFrame:
    """Stream each partition to ``<path>/part-<number>.warc.gz``, with one gzip member per record.

    A record's chunks must be contiguous and in order, as returned by :func:`pages_to_chunks`,
    :func:`read_chunks` and :func:`repartition_by_record`; otherwise the job fails. Files are
    renamed into place once complete, so failed or retried tasks leave no partial or duplicate
    archives.

    The path must not exist. ``<path>/manifest`` is written last and returned; it lists each
    ``file`` and its number of ``records``. Empty input produces no archives and an empty manifest.
    """
    output_uri = folders.qualify_path(chunks.sparkSession, path)
    if folders.exists(chunks.sparkSession, output_uri):
        raise FileExistsError(f"{path} exists already")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, 64)
            for batch in batches
            for offset in range(0, len(batch), 64)
        )
        rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        file_system, output_dir = resolve_filesystem(output_uri)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}.unfinished"
        file_system.create_dir(output_dir)
        with file_system.open_output_stream(temp_path, buffer_size=CHUNK_BYTES) as file:
            num_records = write_records(itertools.chain([first_row], rows), file)
        file_system.move(temp_path, f"{output_dir}/{file_name}")
        yield pa.record_batch({"file": [file_name], "records": [num_records]})

    manifest = chunks.select(*_WRITE_COLUMNS).mapInArrow(
        write_partition, "file string, records bigint"
    )
    return store(manifest, f"{output_uri}/manifest")


def _read_splits(splits: DataFrame, chunk_bytes: int) -> DataFrame:
    """Stream the records that begin in the byte range ``[start, stop)`` of each ``file``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            file_system, file_path = resolve_filesystem(split["file"])
            with file_system.open_input_file(file_path) as file:
                for row in parse_chunks(
                    file, chunk_bytes, split["start"], split["stop"]
                ):
                    buffer.append(row | {"file": split["file"]})
                    buffered_bytes += sum(
                        len(value)
                        for value in row.values()
                        if isinstance(value, bytes | str)
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, _READ_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _READ_SCHEMA)

    return splits.mapInArrow(read_partition, from_arrow_schema(_READ_SCHEMA))


def read_chunks(
    spark: SparkSession,
    path: str,
    chunk_bytes: int = CHUNK_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Stream the ``.warc`` and ``.warc.gz`` files under ``path`` into a table of chunks.

    Each chunk also has its ``file``, the ``offset`` from which its record can be read, and the
    payload's running ``bytes_so_far`` and SHA-256 ``digest_so_far``, so a record's last chunk
    describes the full payload. ``problem`` is null unless the payload does not match its declared
    digest. A corrupt byte range produces a row with only its location and a ``problem``; the
    records before and after it are read normally.

    Files larger than ``split_bytes`` are read by several tasks, after an extra pass to find the
    split boundaries. The records are the same, but corruption that spans a boundary may be reported
    by both splits. A file compressed as a single gzip member is not splittable.
    """
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return _read_splits(
        plan_splits(files.selectExpr("path AS file", "length"), split_bytes),
        chunk_bytes,
    )


def read_records(locations: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the chunks at each ``file`` and ``offset``, as listed by :func:`build_record_index`.

    The rest of each file is not parsed; records that share a gzip member are returned together.
    Duplicate locations are read once, and those with a null or past the end of the file are
    skipped. A location where no record begins produces a ``problem``. Other columns are ignored,
    and empty input returns no rows.
    """
    unique_locations, num_locations = materialize_with_count(
        locations.select("file", "offset").dropna().distinct()
    )
    splits = unique_locations.selectExpr(
        "file", "offset AS start", "offset + 1 AS stop"
    )
    return _read_splits(spread(splits, num_locations), chunk_bytes)


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Index the records from :func:`read_chunks`, resolving each revisit to its response.

    Each row has the ``file``, ``offset``, ``record_id``, ``record_type``, ``page_id`` and ``url``,
    the ``payload_bytes`` and ``payload_digest`` of the full payload, the page that a revisit
    ``refers_to``, and any ``problem``, such as a revisit whose response is missing.
    """
    records = chunks.where("is_last").select(
        "file",
        "offset",
        "record_id",
        warc_field("WARC-Type").alias("record_type"),
        warc_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
        warc_field("WARC-Target-URI").alias("url"),
        warc_field("WARC-Refers-To").alias("target"),
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
        "problem",
    )
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    responses = records.where(~is_revisit).selectExpr(
        "record_id AS target", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    referenced = responses.join(revisits.select("target").distinct(), "target", "semi")
    resolved = lookup_join(
        revisits, referenced.dropDuplicates(["target"]), ["target"], "left"
    )
    problem = coalesce("problem", when(isnull("payload_bytes"), "response not found"))
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", lit(None).cast("bigint")
    )
    return non_revisits.unionByName(resolved.withColumn("problem", problem)).drop(
        "target"
    )


def resolve_payload_chunks(chunks: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and full payload as ``chunk_no`` and ``chunk`` rows.

    A revisit gets the chunks of its response. Only those chunks are shuffled, and payloads are
    never reassembled. A revisit with no response has no rows; :func:`build_record_index` reports it.
    """
    record_type = warc_field("WARC-Type")
    chunk_columns = ["chunk_no", "is_last", "chunk"]
    page_id = warc_field("WARC-Page-ID").try_cast("bigint").alias("page_id")
    page_columns = page_id, warc_field("WARC-Target-URI").alias("url")
    target_id = warc_field("WARC-Refers-To").alias("record_id")
    responses = chunks.where(record_type == "response")
    revisits = materialize(
        chunks.where((record_type == "revisit") & col("is_last")).select(
            *page_columns, target_id
        )
    )
    referenced = TextLookup(revisits.select("record_id").distinct()).join_to(
        responses, ["record_id"]
    )
    referenced_chunks = referenced.select("record_id", *chunk_columns).dropDuplicates(
        ["record_id", "chunk_no"]
    )
    revisit_chunks = lookup_join(revisits, referenced_chunks, ["record_id"]).drop(
        "record_id"
    )
    return responses.select(*page_columns, *chunk_columns).unionByName(revisit_chunks)
