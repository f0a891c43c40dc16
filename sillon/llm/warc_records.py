"""Serialize and parse WARC 1.1 records, written one per gzip member. Runs on executors."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

READ_BYTES = 1 << 14
GZIP_LEVEL = 4
_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def labelled_digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return a digest in WARC header format, such as ``sha1:3I42...``."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP header block for an HTML payload of the given size."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return _format_header_block("HTTP/1.1 200 OK", fields)


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize and gzip one record, adding the block's length and digest to the header fields."""
    block_fields = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_header_block("WARC/1.1", {**fields, **block_fields})
        + block
        + _BLANK_LINE,
        GZIP_LEVEL,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield a seekable stream's records in order, buffering one at a time even if they share a gzip member.

    Corrupt data never aborts the read: it yields a record with a ``problem``, then skips to the next member.
    """
    offset, resyncing = 0, False
    while stream.read(1):
        stream.seek(offset)
        try:
            for record in _split_records(_GzipMemberReader(stream)):
                resyncing = False
                yield {"offset": offset, **record}
            offset = stream.tell()
        except zlib.error:
            if not resyncing:
                yield {"offset": offset, "problem": "bad_gzip"}
            offset, resyncing = _find_next_gzip_magic(stream, offset + 1), True
        stream.seek(offset)


class _GzipMemberReader:
    """Lazily decompresses the gzip member at the stream's current position into the ``held`` buffer.

    A corrupt or truncated member raises ``zlib.error``. Reading it fully leaves the stream at the member's end.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self.held = bytearray()
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def fill(self, size: int) -> bool:
        """Buffer at least ``size`` bytes, returning False if the member ends first."""
        while len(self.held) < size and not self._inflater.eof:
            if not (chunk := self._stream.read(READ_BYTES)):
                raise zlib.error("The member is cut short.")
            self.held += self._inflater.decompress(chunk)
            self._stream.seek(self._stream.tell() - len(self._inflater.unused_data))
        return len(self.held) >= size

    def find(self, delimiter: bytes) -> int:
        """Buffer through the first ``delimiter`` and return its index, or -1 if it is not found."""
        searched = 0
        while (
            index := self.held.find(delimiter, max(searched - len(delimiter), 0))
        ) < 0:
            searched = len(self.held)
            if not self.fill(searched + 1):
                break
        return index

    def skip_rest(self) -> None:
        """Advance to the end of the member, discarding its remaining data."""
        while self.fill(1):
            self.held.clear()


def _find_next_gzip_magic(stream: BinaryIO, offset: int) -> int:
    stream.seek(offset)
    window = b""
    while chunk := stream.read(READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (index := window.find(_GZIP_MAGIC)) >= 0:
            return stream.tell() - len(window) + index
    return stream.tell()


def _split_records(reader: _GzipMemberReader) -> Iterator[dict[str, Any]]:
    """Split records by ``Content-Length``, so that a block can contain any bytes, even other records."""
    buffer = reader.held
    while reader.fill(1):
        header_end = (
            reader.find(_BLANK_LINE)
            if reader.fill(len(_VERSION_PREFIX)) and buffer.startswith(_VERSION_PREFIX)
            else -1
        )
        fields = _fields(buffer[: max(header_end, 0)])
        length_match = _CONTENT_LENGTH_PATTERN.fullmatch(
            fields.get("content-length", "")
        )
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(length_match[0] if length_match else 0)
        # Request one extra byte so the gzip checksum is verified before the member's last record is yielded.
        reader.fill(block_end + len(_BLANK_LINE) + 1)
        if not (length_match and buffer.startswith(_BLANK_LINE, block_end)):
            reader.skip_rest()
            yield {"headers": fields, "problem": "bad_framing"}
            return
        yield _validate_record(fields, bytes(buffer[block_start:block_end]))
        del buffer[: block_end + len(_BLANK_LINE)]


def _validate_record(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    problem = None
    if not _digest_matches(fields.get("warc-block-digest"), block):
        problem = "bad_block_digest"
    # A revisit's payload digest refers to a payload stored in another record.
    elif fields.get("warc-type") != "revisit" and not _digest_matches(
        fields.get("warc-payload-digest"), payload
    ):
        problem = "bad_payload_digest"
    return {
        "headers": fields,
        "http_headers": _fields(http_header),
        "payload": payload,
        "problem": problem,
    }


def _digest_matches(expected_digest: str | None, data: bytes) -> bool:
    """Check ``data`` against a base32 or hex digest. A missing digest or unknown algorithm passes."""
    algorithm, _, value = (expected_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value.upper().rstrip("=") in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )


def _format_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}
