"""Build and parse WARC 1.1 records. Each record is a separate gzip member, so it can be read by byte range."""

import gzip
from base64 import b32decode, b32encode
from collections.abc import Mapping
from hashlib import sha1
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

# Non-alphanumeric characters that do not need percent-encoding in a URI.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;=-._~"
_DEFAULT_URI = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: tickloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record for a page (page_id, url, payload).

    If ``refers_to`` is set, build a revisit record that references that page at ``original_url`` instead.
    """
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    digest = _digest(payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, page["refers_to"], page["original_url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page["refers_to"],
        }
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _encode_record(
        fields, http_headers if is_revisit else http_headers + payload
    )


def parse_page_record(gzip_member: bytes) -> dict:
    """Parse a record created by ``build_page_record``. Raise ValueError on a length or digest mismatch."""
    fields, body = _split_headers(gzip.decompress(gzip_member))
    length = int(fields["Content-Length"])
    http_headers, payload = _split_headers(body[:length])
    is_revisit = fields["WARC-Type"] == "revisit"
    if body[length:] != _BLANK_LINE or not (
        is_revisit or _digest(payload) == fields["WARC-Payload-Digest"]
    ):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if fields["WARC-Target-URI"] == _DEFAULT_URI
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "payload": None if is_revisit else payload,
    }


def _encode_record(fields: Mapping, block: bytes) -> bytes:
    headers = _encode_headers(
        "WARC/1.1",
        {**fields, "WARC-Block-Digest": _digest(block), "Content-Length": len(block)},
    )
    return gzip.compress(headers + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0)


def _encode_headers(start_line: str, fields: Mapping) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = data.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def _digest(data: bytes) -> str:
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def _record_id(*parts) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else _DEFAULT_URI
