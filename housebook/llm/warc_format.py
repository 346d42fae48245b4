"""Serialise and parse WARC 1.1 records and Zstandard-compressed archives (``.warc.zst``).

An archive starts with a skippable frame containing its compression dictionary. Each record follows
in its own frame, so a reader with the dictionary can start at any record's offset.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# The skippable-frame magic number that the WARC-Zstandard specification reserves for dictionaries.
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"

_FRAME_HEADER = "<II"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _serialise_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting fields whose value is None."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in (fields | block_fields).items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def build_warcinfo_record(archive_id: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(archive_id),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialise_record(
        fields, b"software: housebook\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record with only HTTP headers if ``refers_to`` is set.

    Record ids are derived from the page id and payload digest, so a revisit can reference its
    response without a lookup.
    """
    digest = sha1_base32(payload)
    is_revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_SAFE_CHARS) if url else "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
    }
    return _serialise_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


@dataclass(frozen=True)
class WarcRecord:
    """A parsed WARC record with lowercase field names."""

    fields: dict[str, str]
    block: bytes

    def number(self, name: str) -> int | None:
        return int(self.fields[name]) if name in self.fields else None

    def http(self) -> tuple[dict[str, str], bytes]:
        """Split the content block into HTTP headers and body."""
        head, _, body = self.block.partition(_BLANK_LINE)
        return _parse_fields(head.split(b"\r\n")[1:]), body


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading dictionary frame; return empty bytes if there is no dictionary."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )


def create_archive_decompressor(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the dictionary frame, if any, leaving the file at its first record."""
    magic, size = struct.unpack(
        _FRAME_HEADER, archive.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = archive.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(archive: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records one at a time, raising an error on a corrupt record."""
    reader = create_archive_decompressor(archive).stream_reader(
        archive, read_across_frames=True
    )
    stream = io.BufferedReader(reader)
    while version := stream.readline():
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        fields = _parse_fields(lines)
        block = stream.read(int(fields.get("content-length", 0)))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError("a WARC record is cut short or malformed")
        yield WarcRecord(fields, block)
