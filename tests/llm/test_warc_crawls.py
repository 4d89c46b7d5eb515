"""Tests for crawler-generated WARC files. All records and corruption are synthetic."""

import gzip
import io
import tracemalloc
import zlib

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, split

from tallyard.llm import warc
from tallyard.llm.http_bodies import decode_record_chunks
from tallyard.llm.warc_crawls import decode_bodies, link_revisits
from tallyard.llm.warc_format import parse_chunks
from tests.llm.support import generate_text, sha256
from tests.llm.test_warc import make_external_record
from tests.support import assert_rows

PAGE_BODY = f"é\r\n0\r\n\r\n{generate_text(0, 300)}".encode()
GZIP = "Content-Encoding: gzip"
CHUNKED = "transfer-encoding: Chunked"


def chunked(body: bytes) -> bytes:
    parts = [body[offset : offset + 171] for offset in range(0, len(body), 171)]
    framed = [b"%X;a=b\r\n%s\r\n" % (len(part), part) for part in parts]
    return b"".join([*framed, b"0\r\nA: b\r\n\r\n"])


def make_http_record(
    record_id: str,
    body: bytes,
    http_headers: list[str],
    *fields: str,
    kind: str = "response",
) -> bytes:
    header = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "\r\n"]).encode()
    return make_external_record(
        kind, record_id, header + body, "Content-Type: application/http", *fields
    )


def make_digest_header(body: bytes) -> str:
    return f"WARC-Payload-Digest: sha256:{sha256(body)}"


def decode_record(record: bytes, chunk_bytes: int = 500):
    return decode_record_chunks(parse_chunks(io.BytesIO(record), 37), chunk_bytes)


@pytest.mark.parametrize(
    ("http", "encode"),
    [
        (["Content-Encoding: identity"], bytes),
        ([CHUNKED], chunked),
        ([GZIP], lambda body: gzip.compress(body[:99]) + gzip.compress(body[99:])),
        ([GZIP, CHUNKED], lambda body: chunked(gzip.compress(body))),
        (
            ["Content-Encoding: deflate, gzip"],
            lambda body: gzip.compress(zlib.compress(body)),
        ),
        (
            ["Content-Encoding: br"],
            lambda body: pa.compress(body, "brotli", asbytes=True),
        ),
        (
            ["Content-Encoding: zstd"],
            lambda body: pa.compress(body, "zstd", asbytes=True),
        ),
    ],
)
def test_decodes_content_and_transfer_encodings(http, encode):
    for page in (PAGE_BODY, PAGE_BODY[:1000], b""):
        rows = list(decode_record(make_http_record("a", encode(page), http)))
        end_offsets = [*range(500, len(page), 500), len(page)]
        assert b"".join(row["chunk"] for row in rows) == page
        columns = "chunk_no", "is_last", "bytes_so_far", "digest_so_far", "problem"
        assert [tuple(map(row.get, columns)) for row in rows] == [
            (i, end == len(page), end, sha256(page[:end]), None)
            for i, end in enumerate(end_offsets)
        ]


def test_reports_undecodable_bodies():
    for body, http_headers in [
        (PAGE_BODY, [GZIP]),
        (PAGE_BODY, [CHUNKED]),
        (PAGE_BODY, ["Content-Encoding: compress"]),
        (gzip.compress(PAGE_BODY), [GZIP] * 2000),
        (gzip.compress(PAGE_BODY)[:-20], [GZIP]),
        (chunked(PAGE_BODY)[:-30], [CHUNKED]),
        (chunked(gzip.compress(PAGE_BODY))[:300], [GZIP, CHUNKED]),
    ]:
        *_, last_row = decode_record(make_http_record("a", body, http_headers))
        assert last_row["is_last"] and last_row["problem"].startswith(
            "undecodable body"
        )


def test_accepts_digest_with_or_without_transfer_encoding():
    compressed = gzip.compress(PAGE_BODY)
    for digest_input, problem in {
        compressed: None,
        chunked(compressed): None,
        PAGE_BODY: "wrong digest",
    }.items():
        *_, last_row = decode_record(
            make_http_record(
                "a",
                chunked(compressed),
                [GZIP, CHUNKED],
                make_digest_header(digest_input),
            )
        )
        assert last_row["problem"] == problem


def test_decodes_highly_compressed_body_with_bounded_memory():
    compressor = zlib.compressobj(wbits=31)
    size = 2**26
    body = (
        b"".join(compressor.compress(bytes(2**16)) for _ in range(size // 2**16))
        + compressor.flush()
    )
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    tracemalloc.start()
    for row in decode_record(make_http_record("a", body, [GZIP]), 2**18):
        peak_bytes = max(
            peak_bytes,
            pa.total_allocated_bytes()
            - baseline_bytes
            + tracemalloc.get_traced_memory()[1],
        )
    tracemalloc.stop()
    assert (row["bytes_so_far"], row["problem"]) == (
        size,
        None,
    ) and peak_bytes < size / 16


def test_links_revisits_to_responses_by_digest(spark, tmp_path, either_join):
    body = chunked(gzip.compress(PAGE_BODY))
    http_headers = [GZIP, CHUNKED]
    digest_header = make_digest_header(body)
    make_date_header = "WARC-Date: 2024-05-0{}T00:00:00Z".format
    records = [
        make_http_record("a-spoilt", b"", [], digest_header, make_date_header(1)),
        make_http_record("a-undated", body, http_headers, digest_header),
        make_http_record(
            "a-later", body, http_headers, digest_header, make_date_header(3)
        ),
        *[
            make_http_record(
                name, body, http_headers, digest_header, make_date_header(2)
            )
            for name in ("c", "b")
        ],
        make_http_record(
            "named",
            b"",
            http_headers,
            digest_header,
            "WARC-Refers-To: <c>",
            kind="revisit",
        ),
        make_http_record(
            "orphan", b"", http_headers, make_digest_header(b"other"), kind="revisit"
        ),
        make_http_record("bare", b"", http_headers, kind="revisit"),
    ]
    revisit = make_http_record(
        "again",
        b"",
        http_headers,
        digest_header.upper(),
        "WARC-Page-ID: 7",
        kind="revisit",
    )
    (tmp_path / "first.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "second.warc").write_bytes(
        revisit * 2 + make_http_record("cut", body, http_headers)[:-50]
    )
    raw_chunks = warc.read_chunks(spark, str(tmp_path), 100).withColumn(
        "digest", lit("clash")
    )
    chunks = decode_bodies(link_revisits(raw_chunks), 700)

    last_chunks = chunks.filter("is_last AND digest = 'clash'").select(
        "record_id",
        warc.warc_field("WARC-Refers-To"),
        "bytes_so_far",
        split("problem", ":")[0],
    )
    expected = [
        ("<a-spoilt>", None, 0, "wrong digest"),
        *[
            (f"<{name}>", None, len(PAGE_BODY), None)
            for name in ("a-undated", "a-later", "b", "c")
        ],
        ("<named>", "<c>", 0, None),
        *[(f"<{name}>", None, 0, None) for name in ("orphan", "bare")],
        *[("<again>", "<b>", 0, None)] * 2,
        (None, None, None, "damaged file"),
    ]
    assert_rows(last_chunks, expected)
    resolved_chunks = (
        warc.resolve_payload_chunks(chunks)
        .filter("page_id = 7")
        .select("chunk_no", "chunk")
    )
    assert_rows(
        resolved_chunks,
        [*enumerate(PAGE_BODY[i : i + 700] for i in range(0, len(PAGE_BODY), 700))] * 2,
    )


def test_accepts_empty_input_and_rejects_out_of_sequence_chunks(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(make_http_record("a", PAGE_BODY, []))
    chunks = warc.read_chunks(spark, str(tmp_path), 100)
    assert_rows(decode_bodies(link_revisits(chunks.limit(0))), [])
    with pytest.raises(PythonException, match="together in order"):
        decode_bodies(chunks.filter("chunk_no <> 3")).collect()
