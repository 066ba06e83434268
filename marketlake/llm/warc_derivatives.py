"""Build derivative WARC records: link metadata and plain text for archived responses.

Every page becomes a response record; the builder turns responses into a
``metadata`` record (outgoing links) and a ``conversion`` record (plain text).
Both refer to the response by its record id and carry its target, date and
payload digest, so a derivative file can be joined with its source at any time.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tr|ul|title)\b[^>]*>", re.I)
_TAG = re.compile(r"<(?:/?[a-zA-Z]|[!?])[^>]*>")
_LINK = re.compile(r"<(a|area|link|img|iframe|base)(?=[\s/>])((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.I)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))")
_TARGET = {"img": "src", "iframe": "src"}
_CONTROL = re.compile(r"[\x00-\x1f\x7f]+")

RECORD = "record_id string, warc_type string, target_uri string, refers_to string, warc_date string, content_type string, payload_digest string, block_digest string, source_headers string, content_length long, block binary, record binary"


def digest(data: bytes) -> str:
    """Labelled SHA-1 digest in base 32, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(headers: dict[str, str | None], block: bytes) -> bytes:
    """A whole WARC record; headers without a value are left out."""
    lines = [f"{name}: {_CONTROL.sub(' ', value)}" for name, value in headers.items() if value]
    return "\r\n".join([VERSION, *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def plain_text(page: str) -> str:
    """Readable text of a page: no markup, scripts or comments, one line per block."""
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _resolved(base: str, target: str) -> str:
    try:
        return urljoin(base, target)
    except ValueError:
        return target  # not a URL that can be resolved: keep it as written


def links(page: str, base: str) -> list[str]:
    """Outgoing links as ``outlink: <absolute URL> <tag>`` lines, in page order, each once.

    Targets are relative to the page's first ``<base href>``, if it has one, or else to ``base``.
    """
    targets = []
    for tag, attributes in _LINK.findall(_HIDDEN.sub(" ", page)):
        tag = tag.lower()
        wanted = _TARGET.get(tag, "href")
        # The first of repeated attributes counts.
        target = next(("".join(forms) for name, *forms in _ATTRIBUTE.findall(attributes) if name.lower() == wanted), "")
        targets.append((tag, html.unescape(target).strip()))
    base = next((_resolved(base, target) for tag, target in targets if tag == "base" and target), base)
    found = {}
    for tag, target in targets:
        if tag != "base" and target and not target.lower().startswith(("#", "javascript:", "data:")):
            found[f"outlink: {_CONTROL.sub('', _resolved(base, target))} {tag}"] = None
    return list(found)


def _derived(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for source, target, date, source_headers, payload in frame.itertuples(index=False):
            page, target = bytes(payload or b"").decode("utf-8", "replace"), target or ""
            payload_digest = digest(bytes(payload or b""))
            for kind, content_type, text in (
                ("metadata", "application/warc-fields", "".join(f"{line}\r\n" for line in links(page, target))),
                ("conversion", "text/plain; charset=utf-8", plain_text(page)),
            ):
                block = text.encode()
                record_id = f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{source} {kind}')}>"
                headers = {
                    "WARC-Type": kind,
                    "WARC-Record-ID": record_id,
                    "WARC-Refers-To": source,
                    "WARC-Target-URI": target,
                    "WARC-Date": date,
                    "WARC-Block-Digest": digest(block),
                    "WARC-Source-Payload-Digest": payload_digest,
                    "WARC-Source-Headers": source_headers,
                    "Content-Type": content_type,
                }
                record = record_bytes(headers, block)
                rows.append((record_id, kind, target, source, date, content_type, payload_digest, digest(block), source_headers, len(block), block, record))
        yield pd.DataFrame(rows, columns=[field.split()[0] for field in RECORD.split(", ")])


def responses_from_pages(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Response records from ``pages`` (page_id, url, html): record_id, target_uri, warc_date, http_headers, payload.

    Pages carry no fetch time or HTTP headers; ``date`` and a minimal header stand
    in for them. The record id follows from page_id, url and html.
    """
    key = F.sha2(F.to_json(F.struct("page_id", "url", F.sha2("html", 256).alias("html")), {"ignoreNullFields": "false"}), 256)
    part = lambda at, size: F.substring(key, at, size)
    record_id = F.concat(F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-8"), part(13, 3), F.lit("-8"), part(16, 3), F.lit("-"), part(19, 12), F.lit(">"))
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    headers = F.concat(F.lit("HTTP/1.1 200 OK; Content-Type: text/html; charset=utf-8; Content-Length: "), F.octet_length(payload).cast("string"))
    return pages.select(
        record_id.alias("record_id"), F.col("url").alias("target_uri"), F.lit(date).alias("warc_date"), headers.alias("http_headers"), payload.alias("payload")
    )


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response (record_id, target_uri, warc_date, http_headers, payload).

    ``refers_to`` is the response's record id, ``payload_digest`` the digest of its
    payload and ``record`` the whole record as bytes, ready to be written one
    after the other. Bytes that are not UTF-8 become replacement characters. A
    null or empty payload gives records with an empty block, and a null target
    leaves its header out. Repeated responses give repeated records with equal ids.
    """
    columns = ("record_id", "target_uri", "warc_date", "http_headers", "payload")
    return responses.select(*columns).mapInPandas(_derived, RECORD)
