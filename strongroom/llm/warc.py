"""Encode and decode WARC 1.1 records (ISO 28500), compressed individually for random access."""

import base64
import gzip
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

from strongroom.llm.zip_directory import CorruptArchiveError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REVISIT_MIME = "warc/revisit"
PAGE_ID_FIELD = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 3


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def decode_record(data: bytes) -> WarcRecord:
    """Parse one record, compressed or not. The payload is returned as it was transferred."""
    data = gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    field_parts = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in field_parts}
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or len(body) < int(length)
    ):
        raise CorruptArchiveError("this is not a whole WARC record")
    block = body[: int(length)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return WarcRecord(fields, block.partition(_BLANK_LINE)[2] if is_http else block)
