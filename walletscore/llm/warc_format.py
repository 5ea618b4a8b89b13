"""Encode and decode the Zstandard-compressed WARC file format.

A file starts with an optional skippable frame containing a raw or compressed dictionary, followed
by one Zstandard frame per record. Other skippable frames contain no records and are ignored.
"""

import re
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import new as new_hash
from typing import NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the first of 16 skippable frame types, and the dictionary.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

# Supported WARC versions, mandatory header fields, and the digest algorithms that are verified.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = 8
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_FIELD = re.compile(r"([!#-'*+\-.0-9A-Z^-z|~]+):[ \t]*(.*)")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")

# Decompress in small chunks so that the size limit stops a decompression bomb early.
_CHUNK_BYTES = 4096


class WarcFormatError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """The record at ``offset``: its headers (lowercase names) and payload, or a decoding error."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None = None
    error: str | None = None


def encode_skippable_frame(magic: int, content: bytes) -> bytes:
    """Wrap ``content`` in a skippable frame, which Zstandard decoders ignore."""
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode an uncompressed record with the given headers and a computed ``Content-Length``."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_text = f"{_VERSIONS[-1]}\r\n{fields}Content-Length: {len(block)}"
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = _FOLDED_LINE.sub(" ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS:
        raise WarcFormatError("unknown version")
    headers: dict[str, str] = {}
    for line in lines:
        if not (match := _FIELD.fullmatch(line)):
            raise WarcFormatError("malformed header line")
        name = match[1].lower()
        value = match[2].rstrip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in _MANDATORY_FIELDS:
        if not headers.get(name):
            raise WarcFormatError(f"missing {name}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise WarcFormatError("malformed warc-date")
    return headers


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = new_hash(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise WarcFormatError(f"wrong {name}")


def _base32(digest: bytes) -> str:
    return b32encode(digest).decode().lower().rstrip("=")


def decode_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a single record and return its WARC headers and its payload without HTTP headers."""
    raw_headers, _, body = content.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    if not body.endswith(_BLANK_LINE):
        raise WarcFormatError("missing end of record")
    payload = block = body.removesuffix(_BLANK_LINE)
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise WarcFormatError("wrong content-length")
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, data: bytes, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        if not (chunk := data[offset : offset + _CHUNK_BYTES]):
            raise WarcFormatError("truncated frame")
        try:
            content += stream.decompress(chunk)
        except zstandard.ZstdError as error:
            raise WarcFormatError(f"corrupt frame: {error}") from error
        if len(content) > max_bytes:
            raise WarcFormatError("record too large")
        offset += len(chunk)
    return bytes(content), offset - len(stream.unused_data)


def _read_skippable_frame(data: bytes, offset: int) -> tuple[int, bytes] | None:
    """Return the magic number and content of a complete skippable frame at ``offset``, or None."""
    start = offset + _SKIPPABLE_HEADER_BYTES
    if start <= len(data):
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER, data, offset)
        if magic & ~0xF == SKIPPABLE_MAGIC and start + size <= len(data):
            return magic, data[start : start + size]
    return None


def _decompressor_for(data: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    magic, dictionary = _read_skippable_frame(data, 0) or (None, b"")
    if magic != DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    if dictionary.startswith(FRAME_MAGIC):
        dictionary, _ = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, 0, max_bytes
        )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    decompressor.decompressobj()
    return decompressor


def decode_archive(data: bytes, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record in a file. After a corrupt frame, resume at the next magic number."""
    try:
        decompressor = _decompressor_for(data, max_record_bytes)
    except (WarcFormatError, zstandard.ZstdError) as error:
        yield Record(0, {}, error=f"unusable dictionary: {error}")
        return
    offset = 0
    while 0 <= offset < len(data):
        if skippable_frame := _read_skippable_frame(data, offset):
            offset += _SKIPPABLE_HEADER_BYTES + len(skippable_frame[1])
            continue
        end = None
        try:
            content, end = _decompress_frame(
                decompressor, data, offset, max_record_bytes
            )
            yield Record(offset, *decode_record(content))
        except WarcFormatError as error:
            yield Record(offset, {}, error=str(error))
        offset = end or data.find(FRAME_MAGIC, offset + 1)
