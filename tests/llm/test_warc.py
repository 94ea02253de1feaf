import gzip
import time

import pytest

from custlytics.llm.warc import derive_records, digest, parse_headers, plain_text, split_head

# A made-up page and responses.
PAGE = (
    "<!DOCTYPE html><html><head><title>Tea &amp; cake</title><style>p{}</style></head><body>"
    '<!-- note --><h1>Menu</h1><p title="a > b">One<br>two&nbsp;&lt;3</p><script>var t="</p>";</script></body></html>'
)


def response(body, kind="text/html; charset=utf-8", type_="response", more=""):
    http = f"HTTP/1.1 404 Not Found\r\nContent-Type: {kind}\r\nETag: e1\r\n{more}\r\n".encode() + body
    head = (
        f"WARC/1.1\r\nWARC-Type: {type_}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://x.example/\r\n"
        f"WARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: {len(http)}\r\n\r\n"
    )
    return head.encode() + http + b"\r\n\r\n"


def derived(spark, records):
    df = spark.createDataFrame(list(enumerate(records)), "page_id long, record binary")
    return derive_records(df, "page_id").collect()


def test_records_refer_to_their_response(spark):
    metadata, conversion = sorted(derived(spark, [response(PAGE.encode())]), key=lambda r: r.type, reverse=True)
    assert (metadata.type, conversion.type) == ("metadata", "conversion")
    assert "http-status: 404" in metadata.text and "http-etag: e1" in metadata.text
    assert conversion.text == "Tea & cake\nMenu\nOne\ntwo <3"
    for made in (metadata, conversion):
        head, rest = split_head(bytes(made.record))
        _, headers = parse_headers(head)
        block = rest[: int(headers["content-length"])]
        assert block.decode() == made.text and rest[len(block) :] == b"\r\n\r\n"
        assert headers["warc-refers-to"] == made.refers_to == "<urn:uuid:1>"
        assert headers["warc-target-uri"] == "http://x.example/"
        assert headers["warc-payload-digest"] == digest(PAGE.encode())
        assert headers["warc-block-digest"] == digest(block)


def test_odd_records(spark):
    latin = response("<p>été</p>".encode("latin-1"), "text/html; charset=latin-1")
    unknown = response(b"<p>a</p>", "text/html; charset=none-such")
    records = [None, b"", b"junk", response(b"", type_="request"), response(b""), latin, unknown, latin]
    made = derived(spark, records)
    texts = {r.page_id: r.text for r in made if r.type == "conversion"}
    assert texts == {4: "", 5: "été", 6: "a", 7: "été"}
    assert len(made) == 8
    assert derived(spark, records[:1]) == []


def test_pages_in_any_wrapping(spark):
    page = b"<p>one</p><p>two</p>"
    chunked = b"7;x=1\r\n<p>one<\r\nD\r\n/p><p>two</p>\r\n0\r\n\r\n"
    late = b"<!--" + b" " * 2000 + b"--><meta charset=latin-1><p>\xe9t\xe9"
    cases = [
        (response(gzip.compress(page), more="Content-Encoding: gzip\r\n"), "one\ntwo"),
        (response(chunked, more="Transfer-Encoding: chunked\r\n"), "one\ntwo"),
        (response(page, more="Content-Encoding: gzip\r\n"), "one\ntwo"),
        (response(page, more="Content-Encoding: br\r\n"), None),
        (response(b"\xff\xd8\xff", "image/jpeg"), None),
        (response(page, "text/html; charset=undefined"), "one\ntwo"),
        (response(page, "text/html; charset=idna"), "one\ntwo"),
        (response(late, "text/html"), "\u00e9t\u00e9"),
        (response(b"<head><title>T</title><body>x < y <b>z", "text/html"), "T\nx < y z"),
        (response(b"a<svg>b<p>c", "text/html"), "ab\nc"),
    ]
    made = derived(spark, [record for record, _ in cases])
    texts = {r.page_id: r.text for r in made if r.type == "conversion"}
    assert [texts.get(i) for i in range(len(cases))] == [text for _, text in cases]
    assert len(made) == len(cases) + len(texts)


@pytest.mark.parametrize("part", ["<script ", "<!-- ", "<title>", "<a href=\"", "<p title='", "<svg>", "<", "</", "<a \"'>", "<style>x"])
def test_time_grows_with_the_page(part):
    start = time.process_time()
    plain_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5
