"""Streaming readers and writers for gzip-compressed WARC files (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

from matinee.llm.kernels.storage import locate

INDEX_SUFFIX = ".index.jsonl"
PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_GZIP_MEMBER = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22
# Longer headers are treated as corrupt, so a non-WARC file cannot exhaust memory.
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(Exception):
    """The stream is not a sequence of complete WARC records."""


@contextmanager
def _open_atomic(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename on success, so tasks can safely fail or run twice."""
    filesystem, path = locate(address)
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(posixpath.dirname(path))
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), 64):
            yield from batch.slice(offset, 64).to_pylist()


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict with lowercase keys."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _serialize_record(page: dict, date: str) -> bytes:
    """Serialise a page as a WARC response or revisit record.

    Revisit records omit the payload but keep the HTTP header, which declares its length.
    """
    payload = page["payload"]
    url = page["url"]
    is_revisit = page["refers_to"] is not None
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else payload
    )
    warc_fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\s\x00-\x1f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Refers-To": f"<{PAGE_URN}{page['refers_to']}>" if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", warc_fields) + block + _RECORD_END


def write_stream(batches: Iterable[pa.RecordBatch], address: str, date: str) -> bool:
    """Write pages as one gzip stream at the fastest level. Return False if there are no pages."""
    pages = _iter_rows(batches)
    if (first_page := next(pages, None)) is None:
        return False
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_MEMBER)
    with _open_atomic(address) as archive:
        for page in chain([first_page], pages):
            archive.write(compressor.compress(_serialize_record(page, date)))
        archive.write(compressor.flush())
    return True


def _read_next_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        continue
    header = bytearray(line)
    while header and line not in (b"\r\n", b"\n"):
        if (
            not line
            or not header.startswith(b"WARC/")
            or len(header) > _MAX_HEADER_BYTES
        ):
            raise CorruptArchiveError("a record has no whole WARC header")
        header += (line := stream.readline(_MAX_HEADER_BYTES))
    return bytes(header)


def _copy_record(
    header: bytes, stream: BinaryIO, target: pa.NativeFile, level: int
) -> dict:
    """Write a header and its content block as one gzip member and return the index entry."""
    fields = _parse_header_fields(header)
    offset = target.tell()
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise CorruptArchiveError("a record has no Content-Length")
    compressor = zlib.compressobj(level, wbits=_GZIP_MEMBER)
    remaining = int(fields["content-length"])
    target.write(compressor.compress(header))
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise CorruptArchiveError("the last record is cut off")
        target.write(compressor.compress(chunk))
        remaining -= len(chunk)
    target.write(compressor.compress(_RECORD_END) + compressor.flush())
    return {
        "offset": offset,
        "length": target.tell() - offset,
        **_record_metadata(fields),
    }


def _record_metadata(fields: dict[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }


def normalise_archive(source: str, output_dir: str, level: int) -> dict:
    """Rewrite an archive in a single pass, with one gzip member per record and a sidecar index.

    Memory usage is independent of archive and record size. Output names include a hash of the
    source URI, so archives with the same name in different directories do not collide.
    """
    stem = re.sub(r"(\.warc)?(\.gz)?$", "", posixpath.basename(source)).lstrip("._")
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    filesystem, path = locate(source)
    record_count = 0
    try:
        with (
            filesystem.open_input_stream(path, compression=None) as compressed,
            io.BufferedReader(
                gzip.GzipFile(fileobj=compressed, mode="rb"), _CHUNK_BYTES
            ) as stream,
            _open_atomic(f"{output_dir}/{name}{INDEX_SUFFIX}") as index,
            _open_atomic(f"{output_dir}/{name}") as target,
        ):
            while header := _read_next_header(stream):
                entry = {"archive": name, **_copy_record(header, stream, target, level)}
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count += 1
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        return {"source": source, "archive": None, "records": 0, "error": str(error)}
    return {
        "source": source,
        "archive": f"{output_dir}/{name}",
        "records": record_count,
        "error": None,
    }


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_MEMBER))
    fields = _parse_header_fields(_read_next_header(stream))
    payload = stream.read(int(fields["content-length"]))
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    record = _record_metadata(fields) | {"refers_to": fields.get("warc-refers-to")}
    if record["record_type"] != "revisit":
        size, digest = len(payload), _digest(payload)
    else:
        content_length = _parse_header_fields(http_header).get("content-length", "")
        payload = None
        size = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return record | {
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def read_members(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read only the records identified by each row's ``archive``, ``offset`` and ``length``."""
    records, batch_bytes = [], 0
    for address, entries in groupby(
        _iter_rows(batches), key=lambda entry: entry["archive"]
    ):
        filesystem, path = locate(address)
        with filesystem.open_input_file(path) as archive:
            for entry in entries:
                records.append(
                    _parse_member(archive.read_at(entry["length"], entry["offset"]))
                )
                batch_bytes += entry["length"] + len(records[-1]["payload"] or b"")
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)
