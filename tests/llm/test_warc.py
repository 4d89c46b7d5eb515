"""Tests for WARC I/O: exact round trips, third-party files, corruption and bounded memory use."""

import base64
import gzip
import hashlib
import io
import itertools
import random
import tracemalloc
import zlib
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest

from tallyard.llm import warc
from tallyard.llm.reports import archived_pages
from tallyard.llm.tables import SCHEMAS
from tallyard.llm.warc_format import parse_chunks, write_records
from tests.llm.support import (
    generate_text,
    sha256,
    inject_task_failures,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, make_df

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
SHARED = "é" * 50
SHORT = "x" * 99
LONG = "😀" + generate_text(0, 50_000)
# Synthetic payload that looks like a boundary between two WARC records.
WARC_LIKE_CONTENT = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"


def pages(spark, rows):
    return with_conflicting_columns(make_df(spark, SCHEMAS["pages"], rows))


def members(directory) -> list[tuple]:
    """Parse each gzip member as one WARC record, independently of the code under test."""
    records = []
    for file in directory.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
            fields = BytesHeaderParser().parsebytes(
                header.removeprefix(b"WARC/1.1\r\n")
            )
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            records.append((fields, block[:-4].split(b"\r\n\r\n", 1)[1]))
            remaining = decompressor.unused_data
    return records


def make_external_record(
    record_type: str, record_id: str, block: bytes, *fields: str
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
    ]
    header = "\r\n".join([*lines, f"content-length:{len(block)}"])
    return b"\r\n\r\n".join([header.encode(), block, b""])


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    rows = [
        (7, "http://a.example/7", SHARED, 3),
        (None, "http://a.example/none", SHARED, 3),
        *[(3, "http://a.example/3", SHARED, None)] * 2,
        (3, "http://b.example/3", SHARED, None),
        *[(page_id, None, SHORT, None) for page_id in (10, 11)],
        (12, "", None, None),
        (-13, "http://a.example/ \r\nWARC-Type: revisit", WARC_LIKE_CONTENT, None),
        (14, "http://a.example/long", LONG, None),
        (15, "http://b.example/long", LONG, 14),
    ]
    output_dir = tmp_path / "my archives%20+"
    chunks = warc.pages_to_chunks(pages(spark, rows), NOON, chunk_bytes=4099)
    manifest = warc.write_archives(chunks, str(output_dir))
    assert sum(row.records for row in manifest.collect()) == len(rows)

    written_records = [
        (
            fields["WARC-Page-ID"],
            fields["WARC-Type"],
            fields["WARC-Date"],
            payload.decode(),
        )
        for fields, payload in members(output_dir)
    ]
    record_types = ["response" if row[3] is None else "revisit" for row in rows]
    assert_rows(
        written_records,
        [
            (
                page_id and str(page_id),
                record_type,
                "2024-05-01T12:00:00Z",
                "" if refers_to else html or "",
            )
            for (page_id, _, html, refers_to), record_type in zip(rows, record_types)
        ],
    )
    index = warc.build_record_index(warc.read_chunks(spark, str(output_dir), 1000))
    assert_rows(
        index.drop("file", "offset", "record_id", "url"),
        [
            (
                record_type,
                page_id,
                len((html or "").encode()),
                sha256(html or ""),
                None,
                refers_to,
            )
            for (page_id, _, html, refers_to), record_type in zip(rows, record_types)
        ],
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(output_dir))


def test_chunks_have_running_digests_and_can_be_rewritten_after_shuffle(
    spark, tmp_path
):
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    warc.write_archives(
        warc.pages_to_chunks(pages(spark, [(1, "u", LONG), (2, "v", "")]), NOON),
        first_path,
    )
    shuffled = warc.read_chunks(spark, first_path, 7000).repartition(3, "chunk_no")
    warc.write_archives(warc.repartition_by_record(shuffled, 2), second_path)

    payload = LONG.encode()
    columns = ["chunk_no", "is_last", "bytes_so_far", "digest_so_far"]
    end_offsets = [*range(50_000, len(payload), 50_000), len(payload)]
    expected = [
        (i, end == end_offsets[-1], end, sha256(payload[:end]))
        for i, end in enumerate(end_offsets)
    ]
    chunks = warc.read_chunks(spark, second_path, 50_000)
    assert_rows(chunks.select(columns), [*expected, (0, True, 0, sha256(""))])


def test_skewed_payload_round_trips_despite_task_failures(spark, tmp_path, either_join):
    rows = [(i, f"u{i}", SHARED if i % 3 else f"{i} {SHARED}") for i in range(300)]
    chunks = warc.pages_to_chunks(
        inject_task_failures(pages(spark, rows), "page_id"), NOON, chunk_bytes=64
    )
    warc.write_archives(chunks, str(tmp_path / "out"))
    index = warc.build_record_index(warc.read_chunks(spark, str(tmp_path / "out")))
    expected = [(i, 1 if i % 3 and i > 1 else None) for i in range(300)]
    assert_rows(index.select("page_id", "refers_to"), expected)

    payloads = warc.resolve_payload_chunks(
        warc.read_chunks(spark, str(tmp_path / "out"), 64)
    )
    expected_chunks = [
        (page_id, url, chunk_no, bool(chunk_no), html.encode()[64 * chunk_no :][:64])
        for page_id, url, html in rows
        for chunk_no in range(2)
    ]
    assert_rows(payloads, expected_chunks)


def test_reads_third_party_files_and_reports_errors(spark, tmp_path):
    body = bytes(range(256))
    content_type = "Content-Type: application/http; msgtype=response"
    digest = f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}"
    records = [
        make_external_record("warcinfo", "info", b"software: x\r\n\r\n"),
        make_external_record(
            "response", "good", b"HTTP/1.1 200 OK\r\n\r\n" + body, content_type, digest
        ),
        make_external_record("revisit", "again", b"", digest, "WARC-Refers-To: <good>"),
        make_external_record(
            "revisit", "orphan", b"", digest, "WARC-Refers-To: <elsewhere>"
        ),
        make_external_record("resource", "changed", body[1:], digest),
    ]
    # The last two files are intentionally corrupted.
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "cut.warc").write_bytes(
        make_external_record("resource", "kept", b"a") + records[-1][:-50]
    )
    (tmp_path / "junk.warc.gz").write_bytes(gzip.compress(records[1])[:30] + b"junk")

    index = warc.build_record_index(warc.read_chunks(spark, str(tmp_path), 100))
    expected = [
        ("<info>", 15, None),
        ("<good>", 256, None),
        ("<again>", 256, None),
        ("<orphan>", None, "response not found"),
        ("<changed>", 255, "wrong digest"),
        ("<kept>", 1, None),
        *[(None, None, "damaged file")] * 2,
    ]
    assert_rows(
        index.selectExpr("record_id", "payload_bytes", "split(problem, ':')[0]"),
        expected,
    )


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_parser_recovers_from_corruption_with_correct_offsets(pack):
    bodies = [
        generate_text(i, 40_000 if i in (1, 2) else 50).encode() for i in range(6)
    ]
    parts = [
        pack(make_external_record("resource", str(i), body))
        for i, body in enumerate(bodies)
    ]
    # Intentionally corrupt two records and truncate the file partway through a third.
    parts[1], parts[3], parts[5] = (
        parts[1][:12] + parts[1][200:],
        parts[3][4:],
        parts[5][:-30],
    )
    rows = list(parse_chunks(io.BytesIO(b"".join(parts)), 2**20))
    assert [row["offset"] for row in rows] == [
        0,
        *itertools.accumulate(map(len, parts[:-1])),
    ]
    assert [row["chunk"] for row in rows[::2]] == bodies[::2]
    assert all(row["problem"].startswith("damaged file") for row in rows[1::2])


def test_reports_truncated_record_immediately_after_corruption():
    # Intentionally corrupted: garbage bytes followed by a record truncated to two chunks.
    data = (
        make_external_record("resource", "a", b"a")
        + b"junk"
        + make_external_record("resource", "b", b"b" * 90)[:-30]
    )
    rows = list(parse_chunks(io.BytesIO(data), 30))
    assert [row.get("chunk_no") for row in rows] == [0, None, 0, 1, None]


def test_splitting_large_files_across_tasks_preserves_records(spark, tmp_path):
    def gzip_without_compression(data: bytes) -> bytes:
        return gzip.compress(data, compresslevel=0)

    rng = random.Random(0)
    bodies = [rng.randbytes(rng.choice([0, 40, 300, 2500])) for _ in range(60)]
    records = [
        make_external_record("resource", str(i), body) for i, body in enumerate(bodies)
    ]
    for filename, pack in {
        "plain.warc": bytes,
        "stored.warc.gz": gzip_without_compression,
    }.items():
        # One payload is a nested archive, whose records a task could mistake for top-level ones.
        nested_archive = b"".join(
            pack(make_external_record("resource", "inner", b"x" * 50))
            for _ in range(30)
        )
        parts = [
            *records[:20],
            make_external_record("resource", "outer", nested_archive[:-9]),
            *records[20:],
        ]
        (tmp_path / filename).write_bytes(b"".join(map(pack, parts)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "small.warc").write_bytes(
        make_external_record("resource", "small", b"a")
    )
    # Write an intentionally corrupted file.
    compressed = b"".join(map(gzip.compress, records))
    (tmp_path / "damaged.warc.gz").write_bytes(
        compressed[:9000] + bytes(3000) + compressed[12_000:-10]
    )

    unsplit_df, split_df = (
        warc.read_chunks(spark, str(tmp_path), 512, size) for size in (2**30, 1000)
    )
    actual = split_df.selectExpr("*", "spark_partition_id() AS task").collect()
    expected = unsplit_df.filter("problem IS NULL").collect()
    assert_rows([row[:-1] for row in actual if row.problem is None], expected)
    assert {row.file.rsplit("/")[-1] for row in actual if row.problem} == {
        "damaged.warc.gz"
    }
    assert "<inner>" not in {row.record_id for row in actual} and len(
        expected
    ) > 4 * len(records)
    assert len({row.task for row in actual if row.file.endswith("plain.warc")}) > 3


def test_reads_records_by_index_offset(spark, tmp_path):
    parts = [
        gzip.compress(make_external_record("resource", str(i), b"%d" % i * 9))
        for i in range(5)
    ]
    (tmp_path / "five.warc.gz").write_bytes(b"".join(parts))
    chunks = warc.read_chunks(spark, str(tmp_path), 4)
    index = warc.build_record_index(chunks)
    predicate = "record_id IN ('<1>', '<4>')"
    selected = index.filter(predicate)
    assert_rows(
        warc.read_records(selected.union(selected), 4),
        chunks.filter(predicate).collect(),
    )

    invalid_offsets = index.selectExpr(
        "file", "explode(array(3L, 1000000L, NULL)) AS offset", "0 AS start"
    )
    problems = warc.read_records(invalid_offsets).selectExpr(
        "offset", "split(problem, ':')[0]"
    )
    assert_rows(problems, [(3, "damaged file")])
    assert_rows(warc.read_records(index.limit(0)), [])


def test_large_record_round_trips_with_bounded_memory():
    chunk = b"a" * 2**18
    num_chunks = 256
    file = io.BytesIO()
    header = f"WARC/1.1\r\nContent-Length: {num_chunks * len(chunk)}\r\n\r\n"
    base_row = {
        "record_id": "<r>",
        "warc_head": header,
        "http_head": b"",
        "chunk": chunk,
    }
    rows = [
        base_row | {"chunk_no": i, "is_last": i == num_chunks - 1}
        for i in range(num_chunks)
    ]
    tracemalloc.start()
    write_records(rows, file)
    (last_row,) = itertools.islice(
        parse_chunks(io.BytesIO(file.getvalue()), 2**18), num_chunks - 1, None
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < num_chunks * len(chunk) / 16 and last_row[
        "digest_so_far"
    ] == sha256(chunk * num_chunks)

    for invalid_rows, error_pattern in (
        (rows[1:], "in order"),
        (rows[:2], "declared length"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            write_records(invalid_rows, io.BytesIO())


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "out")
    assert_rows(
        warc.write_archives(warc.pages_to_chunks(pages(spark, []), NOON), path), []
    )
    assert_rows(warc.build_record_index(warc.read_chunks(spark, path)), [])


def test_report_matches_expected_sql(spark, data_dir):
    assert_matches_sql(archived_pages(spark, data_dir), "archived_pages", data_dir)
