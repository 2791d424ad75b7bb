"""Record-level I/O for web archives: read ARC versions 1 and 2, and read and write WARC 1.1."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from ampatlas.sources import storage

# Record header fields for each version of the ARC format.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}

_MAX_LINE = 2**24
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**14
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


class CorruptArchiveError(ValueError):
    """Raised when an archive cannot be read past a record. The message is a short error code."""


class ArcRecord(NamedTuple):
    """An ARC capture or version block, with `date` in WARC format."""

    url: str
    ip: str
    date: str
    content_type: str
    block: bytes


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in upper-case Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HTTP_HEADER_END.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


class _MultiMemberGzipReader(io.RawIOBase):
    """Decompress concatenated gzip members. `gzip` copies its large buffer per member, which is slow for small ones."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._member = None
        self._unread = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and (
            (compressed := self._unread or self._file.read(_INFLATE_BYTES))
            or self._member
        ):
            member = self._member or zlib.decompressobj(wbits=31)
            try:
                data = member.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError("bad_compression") from error
            if not (compressed or data or member.eof):
                raise CorruptArchiveError("bad_compression")
            self._member, self._unread = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
        buffer[: len(data)] = data
        return len(data)


@contextmanager
def _open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is gzipped."""
    with io.BufferedReader(storage.open_file(uri), _READ_BYTES) as file:
        yield (
            io.BufferedReader(_MultiMemberGzipReader(file), 4 * _INFLATE_BYTES)
            if file.peek(2).startswith(b"\x1f\x8b")
            else file
        )


def _header_lines(stream: BinaryIO) -> Iterator[bytes]:
    """Yield non-blank lines, each read from the stream's current position."""
    while line := stream.readline(_MAX_LINE):
        if line.strip():
            yield line.rstrip()


def _read_block(stream: BinaryIO, declared_length: bytes) -> bytes:
    """Read a block in chunks, so that a corrupt length cannot trigger a huge allocation."""
    if not declared_length.isdigit() or len(declared_length) > 18:
        raise CorruptArchiveError("bad_length")
    chunks, remaining = [], int(declared_length)
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("cut_off")
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def _warc_date(digits: bytes) -> str:
    """Convert an ARC timestamp to WARC format. Zero-pad or truncate to 14 digits, as old crawlers varied the length."""
    try:
        if not digits.isdigit() or len(digits) < 8:
            raise ValueError(digits)
        return (
            datetime.fromisoformat(
                f"{digits[:8].decode()}T{digits[8:14].decode():0<6}"
            ).isoformat()
            + "Z"
        )
    except ValueError as error:
        raise CorruptArchiveError("bad_date") from error


def read_arc(uri: str) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file. Each version block sets the header format for itself and subsequent records."""
    with _open_archive(uri) as stream:
        field_names = None
        for line in _header_lines(stream):
            is_version_block = line.startswith(b"filedesc:")
            if not (field_names or is_version_block):
                raise CorruptArchiveError("no_version_block")
            block = _read_block(stream, line.rpartition(b" ")[2])
            if is_version_block and not (
                field_names := ARC_FIELDS.get(block.partition(b" ")[0])
            ):
                raise CorruptArchiveError("unknown_version")
            # Crawlers left spaces unescaped in URLs and before content type parameters.
            url, *other_values = re.sub(rb"; +(?=[\w-]+=)", b";", line).rsplit(
                b" ", len(field_names) - 1
            )
            if len(other_values) < len(field_names) - 1:
                raise CorruptArchiveError("bad_header")
            fields = dict(zip(field_names, (url, *other_values), strict=True))
            url, ip, content_type = (
                quote(fields[name], _PUNCTUATION)
                for name in ("url", "ip", "content_type")
            )
            yield ArcRecord(url, ip, _warc_date(fields["date"]), content_type, block)


def encode_warc_record(
    headers: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Encode a WARC record as a gzip member, adding its length and block digest. Null headers are omitted."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block), level, wbits=31
    )


def read_warc_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, block) for each WARC record. Header names are lower-cased and SHA-1 block digests verified."""
    with _open_archive(uri) as stream:
        for version in _header_lines(stream):
            if not version.startswith(b"WARC/"):
                raise CorruptArchiveError("bad_header")
            headers, name = {"": ""}, ""
            while line := stream.readline(_MAX_LINE).decode(errors="replace").rstrip():
                if line[0] in " \t":
                    headers[name] += " " + line.lstrip()
                else:
                    name, _, value = line.partition(":")
                    headers[name := name.lower()] = value.strip()
            block = _read_block(stream, headers.get("content-length", "").encode())
            declared_digest = re.fullmatch(
                r"sha1:([A-Z2-7]{32})", headers.get("warc-block-digest", "")
            )
            if declared_digest and declared_digest[1] != digest(block):
                raise CorruptArchiveError("digest_mismatch")
            yield headers, block
