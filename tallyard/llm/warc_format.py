"""Streaming parser and writer for the WARC format (ISO 28500), using bounded-size chunks."""

import base64
import hashlib
import io
import itertools
import math
import re
import zlib
from collections.abc import Generator, Iterable, Iterator
from functools import cache
from typing import BinaryIO

# Longer headers are treated as corrupt, so scanning for the terminator cannot exhaust memory.
MAX_HEADER_BYTES = 2**20

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_EMPTY_LINES = b"\r\n", b"\n"
_DIGEST_ALGORITHMS = "md5", "sha1", "sha256", "sha512"


def field_pattern(name: str) -> str:
    """Return a regex, valid in Python and Spark, that captures a header field's value in group 1."""
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


@cache
def _compile_field_pattern(name: str) -> re.Pattern:
    return re.compile(field_pattern(name))


def _get_header_field(header: str, name: str) -> str:
    match = _compile_field_pattern(name).search(header)
    return match[1] if match else ""


class RunningDigest:
    """Incrementally hashes a payload with SHA-256 and the algorithm its record declares."""

    def __init__(self, header: str):
        algorithm, _, self._declared = (
            _get_header_field(header, "WARC-Payload-Digest").lower().partition(":")
        )
        self._algorithm = algorithm.replace("-", "")
        self._hashes = {"sha256": hashlib.sha256()}
        # Skip verification: revisit and segmented records do not contain the full hashed payload.
        if _get_header_field(header, "WARC-Type") == "revisit" or _get_header_field(
            header, "WARC-Segment-Number"
        ):
            self._algorithm = None
        if self._algorithm in _DIGEST_ALGORITHMS:
            self._hashes[self._algorithm] = hashlib.new(self._algorithm)

    def add(self, chunk: bytes) -> str:
        """Hash ``chunk`` and return the SHA-256 hex digest of all chunks added so far."""
        for hasher in self._hashes.values():
            hasher.update(chunk)
        return self._hashes["sha256"].hexdigest()

    def is_contradicted(self) -> bool:
        """Return whether the declared digest (hex or base32) differs from the computed digest."""
        if self._algorithm not in self._hashes:
            return False
        digest = self._hashes[self._algorithm].digest()
        declared = self._declared.rstrip("= ")
        if declared == digest.hex():
            return False
        return declared != base64.b32encode(digest).decode().lower().rstrip("=")


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in _EMPTY_LINES:
            break
    return bytes(header)


def _read_record(stream: BinaryIO, header: str, chunk_bytes: int) -> Iterator[dict]:
    content_length = _get_header_field(header, "Content-Length").strip()
    if not (
        header.startswith("WARC/")
        and header.endswith(("\n\n", "\n\r\n"))
        and content_length.isdecimal()
    ):
        raise EOFError("no record begins here")
    is_http = (
        _get_header_field(header, "Content-Type").lower().startswith("application/http")
    )
    http_header = _read_header(
        stream, min(int(content_length), MAX_HEADER_BYTES) if is_http else 0
    )
    payload_size = int(content_length) - len(http_header)
    bytes_read = 0
    digest = RunningDigest(header)
    for chunk_no in range(max(-(-payload_size // chunk_bytes), 1)):
        read_size = min(chunk_bytes, payload_size - bytes_read)
        if len(chunk := stream.read(read_size)) < read_size:
            raise EOFError("the file ends inside a record")
        bytes_read += read_size
        yield {
            "record_id": _get_header_field(header, "WARC-Record-ID"),
            "chunk_no": chunk_no,
            "is_last": bytes_read == payload_size,
            "warc_head": header,
            "http_head": http_header,
            "chunk": chunk,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest.add(chunk),
            "problem": (
                "wrong digest"
                if bytes_read == payload_size and digest.is_contradicted()
                else None
            ),
        }


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current offset, leaving the file at the member's end."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self._inflater.eof):
            compressed = self._inflater.unconsumed_tail or self._file.read1(2**14)
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not (data or compressed):
                raise EOFError("the file ends inside a gzip member")
        buffer[: len(data)] = data
        return len(data)


def _seek_next(file: io.BufferedReader, magic: bytes, start: int) -> None:
    """Seek to the first occurrence of ``magic`` at or after ``start``, or to EOF if there is none."""
    file.seek(start)
    window = b""
    while block := file.read(2**16):
        window = window[1 - len(magic) :] + block
        if (index := window.find(magic)) >= 0:
            file.seek(index - len(window), io.SEEK_CUR)
            return


def parse_chunks(
    file: BinaryIO, chunk_bytes: int, start: int = 0, stop: float = math.inf
) -> Generator[dict, None, int]:
    """Yield the chunks of a plain or gzipped file, with their record or gzip member ``offset``.

    A corrupt byte range yields a single ``problem`` row, and parsing resumes at the next record.
    Parsing begins at ``start`` and ends at EOF or before the first record at or after ``stop``.
    The generator returns that end offset.
    """
    file = io.BufferedReader(file, min(max(stop - start, 2**14), 2**20))
    is_resyncing = False
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    is_plain = file.peek(1).lstrip().startswith(b"WARC/")
    file.seek(start)
    while (offset := file.tell()) < min(file_size, stop):
        stream = file if is_plain else io.BufferedReader(_GzipMemberReader(file))
        try:
            while header := _read_header(stream, MAX_HEADER_BYTES):
                if header not in _EMPTY_LINES:
                    if offset >= stop:
                        return offset
                    for row in _read_record(
                        stream, header.decode(errors="replace"), chunk_bytes
                    ):
                        is_resyncing = False
                        yield row | {"offset": offset}
                offset = file.tell() if is_plain else offset
        except (EOFError, zlib.error) as error:
            if not is_resyncing:
                yield {
                    "offset": offset,
                    "is_last": True,
                    "problem": f"damaged file: {error}",
                }
            is_resyncing = True
            _seek_next(file, _PLAIN_MAGIC if is_plain else _GZIP_MAGIC, offset + 1)
    return offset


def find_split_bounds(file: BinaryIO, start: int, stop: int) -> tuple[int, int]:
    """Return a split's first record offset and parse end offset, equal if it has no records."""
    rows = parse_chunks(file, 2**20, start, stop)
    first_offset = math.inf
    try:
        while True:
            if "chunk" in (row := next(rows)):
                first_offset = min(first_offset, row["offset"])
    except StopIteration as end:
        return min(first_offset, end.value), end.value


def write_records(chunks: Iterable[dict], file: BinaryIO) -> int:
    """Write each record's consecutive chunks as one gzip member and return the record count."""
    chunks, record_count = iter(chunks), 0
    for first in chunks:
        compressor = zlib.compressobj(wbits=_GZIP_WINDOW)
        file.write(
            compressor.compress(first["warc_head"].encode() + first["http_head"])
        )
        remaining_bytes = int(
            _get_header_field(first["warc_head"], "Content-Length")
        ) - len(first["http_head"])
        for chunk_no, row in enumerate(itertools.chain([first], chunks)):
            if (row["record_id"], row["chunk_no"]) != (first["record_id"], chunk_no):
                raise ValueError(
                    f"The chunks of {first['record_id']} are not together in order"
                )
            file.write(compressor.compress(row["chunk"]))
            remaining_bytes -= len(row["chunk"])
            if row["is_last"]:
                break
        if remaining_bytes:
            raise ValueError(
                f"The chunks of {first['record_id']} are not of its declared length"
            )
        file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
        record_count += 1
    return record_count
