"""Streaming reader and writer for WARC 1.1 records (ISO 28500). Payloads are processed in chunks to bound memory use."""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Maps record columns to WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "declared_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
# Characters that would terminate a header line or be trimmed from it.
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x1f\x7f]|^ | $")
_MAX_HEADER_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file or chunk stream contains truncated or corrupt records."""


def write_record(
    stream: BinaryIO,
    first_chunk: Mapping,
    next_chunks: Iterator[Mapping],
    compression_level: int,
) -> None:
    """Write one record as a gzip member, consuming ``next_chunks`` only up to the record's last chunk."""
    http_head = (first_chunk["http_head"] or "").encode("latin-1")
    fields = {
        field: first_chunk[column]
        for column, field in HEADER_FIELDS.items()
        if first_chunk[column] is not None
    }
    fields["Content-Length"] = len(http_head) + first_chunk["payload_bytes"]
    lines = (
        f"{name}: {_UNSAFE_HEADER_PATTERN.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in fields.items()
    )
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW)
    stream.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head
        )
    )

    row, chunk_no, bytes_written = first_chunk, 0, 0
    while True:
        if row is None or (row["record_id"], row["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            raise CorruptArchiveError(
                f"Chunk {chunk_no} of {first_chunk['record_id']} is missing or out of order."
            )
        stream.write(compressor.compress(row["data"]))
        bytes_written += len(row["data"])
        if row["is_last"]:
            break
        row = next(next_chunks, None)
        chunk_no = chunk_no + 1
    if bytes_written != first_chunk["payload_bytes"]:
        raise CorruptArchiveError(
            f"The chunks of {first_chunk['record_id']} do not add up to its length."
        )
    stream.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_chunks(raw_stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from a gzipped or uncompressed archive. A record with no payload yields one empty chunk.

    ``running_digest`` is the SHA-256 of the record's payload read so far. The final digest is validated against
    the record's declared digest when that is a hex-encoded SHA-256, except for revisit records.
    """
    stream = io.BufferedReader(raw_stream, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream, mode="rb"))
    for record_no, record in enumerate(_iter_records(stream)):
        digest = hashlib.sha256()
        remaining = record["payload_bytes"]
        chunk_no = 0
        while remaining or not chunk_no:
            data = stream.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise CorruptArchiveError(f"{record['record_id']} is cut off.")
            digest.update(data)
            remaining -= len(data)
            if not remaining:
                _validate_record_end(stream, record, digest.hexdigest())
            chunk = {
                "chunk_no": chunk_no,
                "is_last": not remaining,
                "data": data,
                "running_digest": digest.hexdigest(),
            }
            yield {**record, "record_no": record_no, **chunk}
            chunk_no += 1


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record's metadata. The caller must consume the payload and record terminator before advancing."""
    while version := stream.readline(64):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"Expected a record but found {version!r}.")
        unfolded = re.sub(
            r"\r?\n[ \t]+",
            " ",
            _read_header_block(stream, _MAX_HEADER_BYTES).decode(errors="replace"),
        )
        pairs = (line.partition(":") for line in unfolded.split("\n"))
        fields = {name.lower(): value.strip(" \t\r") for name, _, value in pairs}
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record does not state its length.")
        record = {
            column: fields.get(field.lower()) for column, field in HEADER_FIELDS.items()
        }
        length = int(fields["content-length"])
        is_http = (record["content_type"] or "").startswith("application/http")
        http_head = (
            _read_header_block(stream, min(length, _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        yield {
            **record,
            "http_head": http_head.decode("latin-1") or None,
            "payload_bytes": length - len(http_head),
        }


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, stopping after at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _validate_record_end(stream: BinaryIO, record: Mapping, digest: str) -> None:
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise CorruptArchiveError(
            f"{record['record_id']} does not end where its length says."
        )
    declared = re.fullmatch(
        r"sha256:([0-9a-f]{64})", (record["declared_digest"] or "").lower()
    )
    if declared and record["record_type"] != "revisit" and declared[1] != digest:
        raise CorruptArchiveError(
            f"The payload of {record['record_id']} does not match its digest."
        )
