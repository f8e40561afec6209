"""Metadata and plain-text records derived from archived web responses.

For every WARC response record two further records are built: a ``metadata`` record,
which describes the response as JSON, and a ``conversion`` record with the page's text.
Both refer to the response by its record id and keep its address, date and digests, so
each can be traced to, and checked against, the capture it came from.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = b"WARC/1.0"
COLUMNS = "record_id string, warc_type string, refers_to string, target_uri string, date string, source_digest string, block_digest string, record binary"
# Headers of the response that its derivatives repeat.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID", "WARC-IP-Address")

# Elements whose content is not shown, and those that start and end a line.
_HIDDEN = frozenset(("script", "style", "noscript", "template"))
_BLOCKS = frozenset(
    "p div br li ul ol tr table h1 h2 h3 h4 h5 h6 title head body article section nav header footer pre blockquote".split()
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(rb"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


class Record(NamedTuple):
    """Headers by name, as written, and the block of a WARC record; a repeated header has the list of its values."""

    headers: dict[str, str | list[str]]
    block: bytes


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as WARC files write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _split_head(data: bytes) -> tuple[bytes, bytes, bytes | None]:
    """First line, other header lines and what follows them (null if they do not end); some servers end lines with bare line feeds."""
    end = _BLANK_LINE.search(data)
    first, _, lines = (data[: end.start()] if end else data).partition(b"\n")
    return first.rstrip(b"\r"), lines, data[end.end() :] if end else None


def _headers(lines: bytes) -> dict[str, str | list[str]]:
    found: dict[str, list[str]] = {}
    for line in _FOLD.sub(b" ", lines).split(b"\n"):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found.setdefault(name.strip(), []).append(value.strip())
    return {name: values if len(values) > 1 else values[0] for name, values in found.items()}


def _values(headers: dict[str, str | list[str]], name: str) -> list[str]:
    """All values of a header, whatever the case of its name."""
    found = [v if isinstance(v, list) else [v] for k, v in headers.items() if k.lower() == name.lower()]
    return [value for values in found for value in values]


def header(headers: dict[str, str | list[str]], name: str, default: str | None = None) -> str | None:
    """The first value of a header."""
    return next(iter(_values(headers, name)), default)


def _unchunk(body: bytes) -> bytes:
    """The data of a chunked body, as far as it goes; a body that does not start with a chunk is returned as it is."""
    chunks, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(chunks)
        chunks.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(chunks) if chunks else body


def _inflate(body: bytes, window_bits: int) -> bytes:
    """Decompress all members, as far as they go."""
    parts = []
    while body:
        member = zlib.decompressobj(window_bits)
        try:
            parts.append(member.decompress(body))
        except zlib.error:
            if not parts:
                raise
            break
        body = member.unused_data
    return b"".join(parts)


def _undo(coding: str, body: bytes) -> bytes:
    """Undo one transfer or content coding; data that are not so coded, as some crawlers store them, stay as they are."""
    try:
        if coding == "chunked":
            return _unchunk(body)
        if coding in ("gzip", "x-gzip"):
            return _inflate(body, 31)
        if coding == "deflate":
            try:
                return _inflate(body, 15)
            except zlib.error:
                return _inflate(body, -15)
        if coding in ("br", "zstd"):
            return pa.input_stream(pa.py_buffer(body), compression={"br": "brotli"}.get(coding, coding)).read()
    except (zlib.error, OSError):
        pass
    return body


def _undo_all(codings: list[str], body: bytes) -> bytes:
    """Undo codings listed in the order in which they were applied."""
    for coding in reversed(",".join(codings).lower().split(",")):
        body = _undo(coding.strip(), body)
    return body


def parse_record(data: bytes) -> Record | None:
    """Read one record; null when the data do not start like one or end within its headers."""
    first, lines, block = _split_head(data)
    if block is None or not first.startswith(b"WARC/"):
        return None
    headers = _headers(lines)
    length = header(headers, "Content-Length", "")
    return Record(headers, block[: int(length)] if length.isascii() and length.isdigit() else block)


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items()), f"Content-Length: {len(block)}".encode()]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


class Page(HTMLParser):
    """What a reader sees of an HTML page: its lines of text, its title and its links."""

    def __init__(self, source: str):
        super().__init__()
        self.links: list[str] = []
        self._shown: list[str] = []
        self._titles: list[list[str]] = []
        self._hidden: list[str] = []
        self._in_title = False
        self.feed(source)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _HIDDEN:
            self._hidden.append(tag)
        elif tag in _BLOCKS and not self._hidden:
            self._shown.append("\n")
        if tag == "title":
            self._in_title = True
            self._titles.append([])
        elif tag == "a":
            self.links += [value or "" for name, value in attrs if name == "href"][:1]

    def handle_endtag(self, tag: str) -> None:
        if tag in self._hidden:
            while self._hidden.pop() != tag:
                pass
        elif tag in _BLOCKS and not self._hidden:
            self._shown.append("\n")
        if tag == "title":
            self._in_title = False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash of "<div/>"

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._shown.append(data.replace("\n", " "))
            if self._in_title:
                self._titles[-1].append(data)

    @property
    def title(self) -> str | None:
        return " ".join("".join(self._titles[0]).split()) if self._titles else None

    @property
    def text(self) -> str:
        """The visible text, one line for each block of the page."""
        lines = (" ".join(line.split()) for line in "".join(self._shown).split("\n"))
        return "\n".join(line for line in lines if line)


def _decode(payload: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type) or _CHARSET.search(payload[:2048].decode("latin-1"))
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive(response: Record) -> Iterator[tuple]:
    """The metadata and conversion records of one response, as rows of ``COLUMNS``."""
    source_id = header(response.headers, "WARC-Record-ID", "")
    status, lines, body = _split_head(response.block)
    body = body or b""
    http = _headers(lines)
    payload = _undo_all(_values(http, "Transfer-Encoding"), body)
    page = Page(_decode(_undo_all(_values(http, "Content-Encoding"), payload), header(http, "Content-Type", "")))
    payload_digest = header(response.headers, "WARC-Payload-Digest") or digest(payload)
    about = {
        "warc_headers": response.headers,
        "status": status.decode("latin-1"),
        "http_headers": http,
        "payload_digest": payload_digest,
        # Some crawlers take the digest before they undo the transfer coding.
        "payload_digest_holds": payload_digest in (digest(payload), digest(body)),
        "title": page.title,
        "links": page.links,
    }
    made = (
        ("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode()),
        ("conversion", "text/plain; charset=utf-8", page.text.encode("utf-8", "replace")),
    )
    for kind, media_type, block in made:
        # The id follows from the source, so a repeated or retried run names the record alike.
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
        headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source_id}
        headers |= {k: v for k in KEPT_HEADERS if (v := header(response.headers, k)) is not None}
        headers |= {"WARC-Source-Payload-Digest": payload_digest, "WARC-Block-Digest": digest(block), "Content-Type": media_type}
        yield (
            record_id, kind, source_id, headers.get("WARC-Target-URI"), headers.get("WARC-Date"),
            payload_digest, headers["WARC-Block-Digest"], write_record(headers, block),
        )


def derivatives(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Two rows of ``COLUMNS`` for every response among raw WARC records.

    ``record`` is the whole derived record, ready to be appended to a WARC file.  Null or
    malformed data and records of other types give no rows; a response without HTTP
    headers or payload gives an empty text.  Repeated responses give repeated rows with the
    same ids.  Other columns are ignored.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = (parse_record(r.as_py() or b"") for r in batch.column(0))
            rows = [row for r in parsed if r and header(r.headers, "WARC-Type") == "response" for row in derive(r)]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "record" else pa.string()) for n, c in zip(names, columns)], names)

    return records.select(F.col(record_col).cast("binary")).mapInArrow(build, COLUMNS)
