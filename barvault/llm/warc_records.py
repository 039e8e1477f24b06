"""Serialization and parsing of WARC 1.1 records and their Zstandard frames."""

import base64
import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import zstandard

# Zstandard magic numbers: the range for skippable frames, and the one that marks an archive's dictionary frame.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_MAGIC_AND_LENGTH = "<II"

# An empty skippable frame, which readers ignore. Its bytes happen to be valid ASCII.
EMPTY_FRAME = struct.pack(_MAGIC_AND_LENGTH, _SKIPPABLE_MAGIC_RANGE.start, 0)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, and the HTTP response body."""

    fields: dict[str, str]
    payload: bytes


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def build_page_record(page: dict, date: str) -> bytes:
    """Serialize a page (``page_id, url, size, sha1, payload``) as a response, or a revisit if ``original`` is set."""
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["sha1"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base32(page['sha1'])}",
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, page["sha1"], date),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(data: bytes) -> Record:
    """Parse a single WARC record and validate its ``Content-Length``."""
    header, _, rest = data.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or rest[int(fields["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("a frame does not hold exactly one WARC record")
    return Record(fields, rest.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)[2])


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of an archive."""
    return (
        struct.pack(_MAGIC_AND_LENGTH, _DICTIONARY_MAGIC, len(dictionary)) + dictionary
    )


def iter_frames(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, length and content of each record frame, decompressed with the embedded dictionary."""
    decompressor = zstandard.ZstdDecompressor()
    end = 0
    while end < len(archive):
        start = end
        magic, length = struct.unpack(
            _MAGIC_AND_LENGTH, archive[start : start + 8].ljust(8, b"\xff")
        )
        if magic in _SKIPPABLE_MAGIC_RANGE:
            end += 8 + length
            if magic == _DICTIONARY_MAGIC:
                decompressor = _make_decompressor(archive[end - length : end])
            continue
        frame, content = decompressor.decompressobj(), []
        while not frame.eof and (chunk := archive[end : end + _READ_BYTES]):
            content.append(frame.decompress(chunk))
            end += len(chunk) - len(frame.unused_data)
        if not frame.eof:
            raise ValueError(f"the archive is cut off in the record at byte {start}")
        yield start, end - start, b"".join(content)
    if end > len(archive):
        raise ValueError("the archive is cut off in a skippable frame")


def _make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _escape_uri(url: str | None) -> str:
    """Percent-encode a URL, including whitespace and control characters, to prevent header injection."""
    return quote(url, safe="%:/?#[]@!$&'()*+,;=") if url else "about:blank"


def _record_id(page: dict, sha1: bytes, date: str) -> str:
    """Derive a deterministic id from the capture, so a revisit can reference a record written by another task."""
    name = f"{_escape_uri(page['url'])} {page['page_id']} {date} {sha1.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
