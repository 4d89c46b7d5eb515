"""Decodes the transfer and content encodings of archived HTTP bodies, using bounded buffers."""

import hashlib
import io
import itertools
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa

from tallyard.llm.warc_format import RunningDigest, field_pattern

_READ_BUFFER_BYTES = 2**16
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;.*)?\r?\n")
# Maps HTTP encoding names to Arrow codecs. Arrow's gzip codec also reads zlib streams.
_CODECS = {
    "gzip": "gzip",
    "x-gzip": "gzip",
    "deflate": "gzip",
    "br": "brotli",
    "zstd": "zstd",
}


class _ConcatenatedStream(io.RawIOBase):
    """Exposes an iterable of byte chunks as a single readable stream."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(pending))
        buffer[:size], self._rest = pending[:size], pending[size:]
        return size


def _decode_chunked(stream: io.BufferedReader) -> Iterator[bytes]:
    while size_match := _CHUNK_SIZE_PATTERN.fullmatch(
        stream.readline(_READ_BUFFER_BYTES)
    ):
        if not (remaining := int(size_match[1], 16)):
            return
        while remaining and (data := stream.read(min(remaining, _READ_BUFFER_BYTES))):
            remaining -= len(data)
            yield data
        if stream.readline(2) not in (b"\r\n", b"\n"):
            break
    raise ValueError("broken chunked coding")


def _decode_stream(chunks: Iterable[bytes], encoding: str) -> Iterator[bytes]:
    stream = io.BufferedReader(_ConcatenatedStream(chunks))
    # Revisit records and "304 Not Modified" responses declare encodings but have no body.
    if not stream.peek(1):
        return
    if encoding == "chunked":
        yield from _decode_chunked(stream)
    elif encoding in _CODECS:
        with pa.CompressedInputStream(
            pa.PythonFile(stream, "r"), _CODECS[encoding]
        ) as decompressed:
            while data := decompressed.read(_READ_BUFFER_BYTES):
                yield data
    else:
        raise ValueError(f"unknown coding {encoding}")


def _decode_header_encodings(
    chunks: Iterable[bytes], http_head: bytes, header_name: str
) -> Iterator[bytes]:
    """Decode the encodings listed in an HTTP header, in reverse order."""
    header_value = ",".join(
        re.findall(field_pattern(header_name), http_head.decode("latin-1"))
    ).lower()
    encodings = [
        name for name in re.findall(r"[^,\s]+", header_value) if name != "identity"
    ]
    if len(encodings) > len(_CODECS):
        raise ValueError("too many codings")
    for encoding in reversed(encodings):
        chunks = _decode_stream(chunks, encoding)
    yield from chunks


def decode_record_chunks(rows: Iterator[dict], chunk_bytes: int) -> Iterator[dict]:
    """Convert the ordered chunk rows of one record into chunk rows of its decoded body."""
    last_row = first_row = next(rows)
    declared_digest, body_digest, buffer = (
        RunningDigest(first_row["warc_head"]),
        hashlib.sha256(),
        bytearray(),
    )
    chunk_numbers = itertools.count()

    def iter_raw_chunks() -> Iterator[bytes]:
        nonlocal last_row
        for last_row in itertools.chain([first_row], rows):
            yield last_row["chunk"]

    def iter_entity_body() -> Iterator[bytes]:
        for data in _decode_header_encodings(
            iter_raw_chunks(), first_row["http_head"], "Transfer-Encoding"
        ):
            declared_digest.add(data)
            yield data

    def flush_chunk(is_last: bool = False, problem: str | None = None) -> dict:
        chunk = bytes(buffer[:chunk_bytes])
        chunk_no = next(chunk_numbers)
        del buffer[:chunk_bytes]
        body_digest.update(chunk)
        return first_row | {
            "chunk_no": chunk_no,
            "is_last": is_last,
            "chunk": chunk,
            "bytes_so_far": chunk_no * chunk_bytes + len(chunk),
            "digest_so_far": body_digest.hexdigest(),
            "problem": problem,
        }

    decode_error = None
    try:
        for data in _decode_header_encodings(
            iter_entity_body(), first_row["http_head"], "Content-Encoding"
        ):
            buffer += data
            while len(buffer) > chunk_bytes:
                yield flush_chunk()
    except (OSError, ValueError) as exc:
        decode_error = f"undecodable body: {exc}"
    (last_row,) = deque(itertools.chain([last_row], rows), maxlen=1)
    # The WARC spec digests the body after transfer decoding, though most crawlers digest it before.
    can_clear_problem = last_row["problem"] and not declared_digest.is_contradicted()
    yield flush_chunk(
        last_row["is_last"],
        decode_error or (None if can_clear_problem else last_row["problem"]),
    )
