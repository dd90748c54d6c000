"""Derivatives of web archive responses: metadata and plain-text conversion records.

Each response record gives two records that refer to it by its identifier: a
``metadata`` record with its archive and HTTP headers, title and links as JSON, and a
``conversion`` record with its text.  Both keep the response's address, date and
payload digest, carry a digest of their own block and name each other.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

RESPONSE_COLUMNS = ("record_id", "target_uri", "date", "payload_digest", "http")
DERIVED_SCHEMA = ("refers_to string, type string, record_id string, target_uri string, "
                  "source_digest string, block_digest string, header string, block string")

_TAG = re.compile(r"""<(?:!--|(/?)([A-Za-z][^\s/>]*+)"""
                  r"""((?:[^>"']|"[^"<]*"|'[^'<]*')*+>|[^>]*+>)|[!?][^>]*+>)""")
_LINK = re.compile(r"""(?:^|\s)(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
# Elements whose content is no text, and those that begin a new line.
_HIDDEN = {"script", "style", "template", "noscript", "iframe"}
_BLOCKS = set("address article aside blockquote br dd div dl dt fieldset figcaption figure footer "
              "form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th "
              "title tr ul".split())


def read_page(page: str, base: str = "") -> tuple[str, str, list[str]]:
    """A page's title, its text with one line per block, and its links made absolute.

    One pass over the tags.  A hidden element or comment that is never closed
    hides the rest of the page, as in browsers.
    """
    text, links, title, at = [], [], [], 0
    in_title, last = False, page.rfind(">") + 1
    while found := _TAG.search(page, at, last):
        (title if in_title else text).append(page[at:found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if found[0] == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
        elif name in _HIDDEN and not found[1]:
            closing = re.compile(f"</{name}", re.I).search(page, at)
            at = closing.start() if closing else len(page)
        elif name == "title":
            in_title = not found[1]
        elif name in _BLOCKS:
            text.append("\n")
        if name and not found[1]:
            for link in _LINK.finditer(found[3]):
                address = html.unescape(next(x for x in link.groups() if x is not None)).strip()
                try:
                    links.append(urljoin(base, address))
                except ValueError:  # an address that can't be read stays as it is
                    links.append(address)
        last = max(last, at)
    text.append(page[at:])
    lines = (" ".join(x.split()) for x in html.unescape("".join(text)).split("\n"))
    return " ".join(html.unescape("".join(title)).split()), "\n".join(x for x in lines if x), links


def read_http(block: bytes) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, headers in order and decoded body of an HTTP response."""
    head, split, body = block.partition(b"\r\n\r\n")
    if not split or not head.startswith(b"HTTP/"):
        head, body = b"", block
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines)]
    kind = next((v for k, v in headers if k.lower() == "content-type"), "")
    charset = _CHARSET.search(kind)
    try:
        return status, headers, body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return status, headers, body.decode("utf-8", "replace")


def digest(block: bytes) -> str:
    """A block's digest as archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derivatives(source: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    block = source["http"] or b""
    source_digest = source["payload_digest"] or digest(block.partition(b"\r\n\r\n")[2] or block)
    status, headers, body = read_http(block)
    title, text, links = read_page(body, source["target_uri"] or "")
    own = {"WARC-Type": "response", "WARC-Record-ID": source["record_id"],
           "WARC-Target-URI": source["target_uri"], "WARC-Date": source["date"],
           "WARC-Payload-Digest": source_digest}
    about = {"warc": {k: v for k, v in own.items() if v is not None},
             "http": {"status": status, "headers": headers},
             "html": {"title": title, "links": links}}
    blocks = {"metadata": ("application/json", json.dumps(about, ensure_ascii=False)),
              "conversion": ("text/plain", text)}
    name = source["record_id"] or f"{source['target_uri']} {source['date']} {source_digest}"
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {kind}')}>" for kind in blocks}
    rows = []
    for kind, other in (("metadata", "conversion"), ("conversion", "metadata")):
        content_type, content = blocks[kind]
        data = content.encode("utf-8", "replace")
        fields = {"WARC-Type": kind, "WARC-Record-ID": ids[kind],
                  "WARC-Refers-To": source["record_id"], "WARC-Concurrent-To": ids[other],
                  "WARC-Target-URI": source["target_uri"], "WARC-Date": source["date"],
                  "WARC-Source-Payload-Digest": source_digest, "WARC-Block-Digest": digest(data),
                  "Content-Type": content_type, "Content-Length": len(data)}
        header = "".join(f"{k}: {' '.join(str(v).split())}\r\n"
                         for k, v in fields.items() if v is not None)
        rows.append({"refers_to": source["record_id"], "type": kind, "record_id": ids[kind],
                     "target_uri": source["target_uri"], "source_digest": source_digest,
                     "block_digest": digest(data), "header": f"WARC/1.1\r\n{header}\r\n",
                     "block": data.decode()})
    return rows


def derive_records(responses: DataFrame) -> DataFrame:
    """Two derived records for each response record.

    ``responses`` has the columns of :data:`RESPONSE_COLUMNS`, ``http`` holding
    the bytes of status line, headers and body; other columns are ignored.
    ``header`` and ``block`` together are a record as it stands in an archive
    file.  A null or empty response gives records without content, a field that
    is null is left out of the headers, and repeated responses repeat.
    """
    names = [x.split()[0] for x in DERIVED_SCHEMA.split(", ")]

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = [y for x in batch.slice(at, 500).to_pylist() for y in derivatives(x)]
                yield pa.record_batch({n: pa.array([r[n] for r in rows], pa.string())
                                       for n in names})

    return responses.select(*RESPONSE_COLUMNS).mapInArrow(derived, DERIVED_SCHEMA)
