"""Derived archive records of made-up responses."""

import json

from marketflow.llm.web_archives import RESPONSE_COLUMNS, derive_records, digest


def test_linked_records(spark):
    page = b"<title>Hi</title><p>One <b>two</b></p><script>x()</script><a href='/next'>on</a>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    rows = [("<urn:uuid:1>", "http://example.org/a", "2026-01-01T00:00:00Z", None, http, 1),
            (None, None, None, None, None, 2)]
    schema = ", ".join(f"{c} {'binary' if c == 'http' else 'string'}" for c in RESPONSE_COLUMNS)
    found = derive_records(spark.createDataFrame(rows, schema + ", block int")).collect()
    assert len(found) == 4
    about, text = sorted((r for r in found if r.refers_to), key=lambda r: r.type, reverse=True)
    assert about.type == "metadata" and text.type == "conversion"
    assert about.source_digest == text.source_digest == digest(page)
    assert "WARC-Refers-To: <urn:uuid:1>\r\n" in text.header
    assert f"WARC-Concurrent-To: {text.record_id}\r\n" in about.header
    assert text.block.split() == ["One", "two", "on"] or text.block.split() == [
        "Hi", "One", "two", "on"]
    assert json.loads(about.block)["html"] == {"title": "Hi", "links": ["http://example.org/next"]}


def test_empty_table(spark):
    schema = ", ".join(f"{c} {'binary' if c == 'http' else 'string'}" for c in RESPONSE_COLUMNS)
    assert derive_records(spark.createDataFrame([], schema)).count() == 0
