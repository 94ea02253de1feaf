"""Derived WARC records from crawled responses.

Each response record gives two more: a metadata record with the facts about the
fetch, and a conversion record with the page's plain text.  Both refer to the
response by its id and keep its target, date and payload digest; their own ids
follow from the response's, so a rerun makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Elements whose content is no text of the page.  Browsers take what follows an
#: unclosed one of the first two for its content.
HIDDEN = ("script", "style", "noscript", "template", "svg")
TO_THE_END = ("script", "style", "title")
#: Elements that begin and end a line.
BREAKS = set(
    "address article aside blockquote br div dd dl dt footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p "
    "pre section table td th tr ul".split()
)
TAG_NAME = re.compile(r"</?([a-z][^\s/>]*)", re.I)
TAG_REST = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([A-Za-z0-9_.:-]+)", re.I)
#: Media types, besides text/..., whose payload is text.
TEXT_TYPES = re.compile(r"(?:text/.*|application/(?:.*\+)?(?:xhtml|xml|json|javascript).*)?", re.I)
#: A compressed page that unpacks to more than this is no page.
MOST_BYTES = 1 << 28

DERIVED = (
    "record_id string, type string, refers_to string, target_uri string, date string, "
    "source_digest string, block_digest string, text string, record binary"
)


def end_of(page: str, name: str, start: int) -> re.Match | None:
    """The closing tag of element ``name`` after ``start``."""
    return re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(page, start)


def plain_text(page: str) -> str:
    """The visible text of an HTML page, title first, one line per block.

    The page is read once from start to end.  A search that finds no end isn't
    made again, so the time grows in proportion to any page, however broken.
    """
    title, parts, at, unclosed = None, [], 0, set()
    while (tag := page.find("<", at)) >= 0:
        parts.append(page[at:tag])
        name = TAG_NAME.match(page, tag)
        if page.startswith(("<!", "<?"), tag):
            mark = "-->" if page.startswith("<!--", tag) else ">"
            end = page.find(mark, tag + 2)
            at = len(page) if end < 0 else end + len(mark)
            parts.append(" ")
            continue
        if not name:
            parts.append("<")
            at = tag + 1
            continue
        rest = TAG_REST.match(page, name.end())
        if not rest:  # The tag goes on to the end of the page.
            at = len(page)
            break
        at, element = rest.end(), name[1].lower()
        if element in BREAKS:
            parts.append("\n")
        opens = page[tag + 1] != "/" and not rest[0].endswith("/>")
        if opens and element in (*HIDDEN, "title") and element not in unclosed:
            end = end_of(page, element, at)
            if end is None and element not in TO_THE_END:
                unclosed.add(element)
                continue
            content = page[at : end.start() if end else len(page)]
            if element == "title" and title is None:
                title = content
            at = end.end() if end else len(page)
            parts.append(" ")
    parts.append(page[at:])
    lines = (" ".join(html.unescape(line).split()) for line in [title or "", *"".join(parts).split("\n")])
    return "\n".join(line for line in lines if line)


def unchunked(payload: bytes) -> bytes:
    """A body sent in chunks as one piece; as it is if it has no such form."""
    pieces, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]{1,15})[^\r\n]{0,4096}\r?\n").match(payload, at):
        length = int(size[1], 16)
        pieces.append(payload[size.end() : size.end() + length])
        at = size.end() + length
        at += 2 if payload.startswith(b"\r\n", at) else 1
        if not length:
            break
    return b"".join(pieces) if pieces else payload


def unpacked(payload: bytes, headers: dict[str, str]) -> bytes | None:
    """The page as the server meant it; null if it can't be unpacked."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = unchunked(payload)
    coding = headers.get("content-encoding", "").strip().lower()
    if coding in ("", "identity"):
        return payload
    if coding not in ("gzip", "x-gzip", "deflate"):
        return None
    for bits in (47, -15):  # With a header, or without one as some servers send it.
        try:
            unpacking = zlib.decompressobj(bits)
            page = unpacking.decompress(payload, MOST_BYTES)
            return None if unpacking.unconsumed_tail else page
        except zlib.error:
            continue
    # Crawlers often store the unpacked page with the old header.
    return payload


def decoded(page: bytes, kind: str) -> str:
    """``page`` in the charset that its header or first kilobyte names, else in
    UTF-8, else in the charset it names further on."""
    early = CHARSET.search(kind.encode()) or CHARSET.search(page[:1024])
    for charset, errors in ((early, "replace"), (None, "strict"), (CHARSET.search(page), "replace")):
        if charset or errors == "strict":
            try:
                return page.decode(charset[1].decode() if charset else "utf-8", errors)
            except (LookupError, UnicodeError):
                continue
    return page.decode("utf-8", "replace")


def digest(block: bytes) -> str:
    """A labelled digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def parse_headers(head: bytes) -> tuple[str, dict[str, str]]:
    """First line and headers, names in lower case; folded lines are joined."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines()
    pairs = (line.partition(":") for line in lines[1:])
    return (lines or [""])[0], {name.strip().lower(): value.strip() for name, _, value in pairs}


def split_head(data: bytes) -> tuple[bytes, bytes]:
    """Headers and what follows the first empty line."""
    end = re.search(rb"\r?\n\r?\n", data)
    return (data[: end.start()], data[end.end() :]) if end else (data, b"")


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    """A whole WARC record with its length and closing lines."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def derive(record: bytes | None) -> list[tuple]:
    """The metadata and conversion records of one response; none for anything else.

    Images and other payloads without text have a metadata record only.
    """
    version, source = parse_headers((split := split_head(record or b""))[0])
    if not version.startswith("WARC/") or source.get("warc-type", "").lower() != "response":
        return []
    length = source.get("content-length", "")
    block = split[1][: int(length)] if length.isdigit() else split[1]
    http, payload = split_head(block)
    status, answer = parse_headers(http)
    kind = answer.get("content-type", "")
    is_text = TEXT_TYPES.fullmatch(kind.partition(";")[0].strip())
    body = unpacked(payload, answer) if is_text else None
    source_id = source.get("warc-record-id", "")
    source_digest = source.get("warc-payload-digest") or digest(payload)
    facts = {"http-status": " ".join(status.split()[1:2]), "content-type": kind, "payload-bytes": str(len(payload))}
    facts |= {f"http-{name}": answer[name] for name in ("last-modified", "etag", "content-language") if name in answer}
    derived = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts.items()))]
    if body is not None:
        page = decoded(body, kind)
        text = plain_text(page) if "html" in kind.lower() or not kind else page
        derived.append(("conversion", "text/plain; charset=utf-8", text))
    made = []
    for type_, media, content in derived:
        data = content.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {type_}')}>"
        headers = {
            "WARC-Type": type_,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": source.get("warc-target-uri", ""),
            "WARC-Date": source.get("warc-date", ""),
            "WARC-Payload-Digest": source_digest,
            "WARC-Block-Digest": digest(data),
            "Content-Type": media,
        }
        made.append(
            (
                record_id,
                type_,
                source_id,
                headers["WARC-Target-URI"],
                headers["WARC-Date"],
                source_digest,
                headers["WARC-Block-Digest"],
                data.decode(),
                write_record(headers, data),
            )
        )
    return made


def derive_records(responses: DataFrame, key: str) -> DataFrame:
    """Metadata and conversion records of all responses.

    Reads ``record``, a whole WARC record as binary, and the column ``key``,
    which is passed on to tell whose records they are.  Returns key, record_id,
    type, refers_to, target_uri, date, source_digest, block_digest, text (the
    record's content) and record (to be written to a file as it is).  Null
    and broken records and those of other types give no rows; empty pages give
    an empty text; repeated responses give repeated records.  Pages of any length
    are converted whole.
    """
    names = [column.split()[0] for column in DERIVED.split(", ")]

    def derived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(k, *made) for k, record in zip(batch[key], batch["record"]) for made in derive(record)]
            yield pd.DataFrame(rows, columns=[key, *names])

    key_type = responses.schema[key].dataType.simpleString()
    return responses.select(key, "record").mapInPandas(derived, f"`{key}` {key_type}, {DERIVED}")
