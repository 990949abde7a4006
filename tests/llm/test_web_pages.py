from __future__ import annotations

import gzip
import json
import time
import zlib

import pytest

from counterdesk.llm.html_blocks import parse_page
from counterdesk.llm.html_extraction import extract_main_text, main_text
from counterdesk.llm.warc_derivatives import derive_records, digest, page_bytes, parse_record

ARTICLE = """<h1>A title</h1><p>The first paragraph, with <b>bold</b>
   words; and more of it.<p>Second &amp; last one: it isn&#39;t closed<br>here.<ul><li>one<li>two, three</ul>"""
TEXT = "A title\nThe first paragraph, with bold words; and more of it.\nSecond & last one: it isn't closed here.\none\ntwo, three"
PAGE = f"""<!DOCTYPE html><html><head><title>T &lt;x&gt;</title><style>p{{{{}}}}</style><script>var t="</p>";</script></head>
<body><header><a href="/">Home</a></header><nav><ul><li><a href='/a?b&amp;c'>Menu</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies, as all do. Accept them, please.</div><{{0}}>{ARTICLE}</{{1}}>
<section class="comments"><p>A reader wrote this long comment, and it is not the article. Really!</p></section>
<form>Name <input></form><aside>Other news, today.</aside><footer>&copy; 2026, somebody.</footer></body></html>"""


def test_article_among_page_furniture():
    assert main_text(PAGE.format("article", "article")) == TEXT
    assert main_text(PAGE.format('div class="post"', "div")) == TEXT


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="layout has-sidebar">{}</div>',
        '<div class="no-sidebar"><div class="side">Other news, today.</div><div>{}</div></div>',
        '<div class="story related">{}</div>',
        "<form action='/'><nav>Menu</nav><div>{}</div></form>",
    ],
)
def test_layout_names_around_the_article(layout):
    page = f"<html><body>{layout.format(ARTICLE)}<footer>&copy; 2026, somebody.</footer></body></html>"
    assert main_text(page) == TEXT


def test_scores_choose_the_text():
    """Without any telling names, the long and punctuated blocks are the article."""
    links = "".join(f"<li><a href='/{i}'>Place {i}</a></li>" for i in range(30))
    words = "It goes on, as such texts do; then it ends. " * 3
    page = f"<body><div class='x1'><ul>{links}</ul></div><div class='x2'><p>{words}</p><p>{words}</p></div></body>"
    assert main_text(page) == "\n".join([words.strip()] * 2)


@pytest.mark.parametrize(
    "damaged", ["<a " + 'b="c" ' * 10_000, "<a " * 100_000, "<svg \"" * 20_000, "<div>x" * 20_000 + "</p>" * 20_000]
)
def test_damaged_tags_take_linear_time(damaged):
    start = time.process_time()
    parse_page("<p>text</p>" + damaged)
    assert time.process_time() - start < 5


def test_odd_pages(spark):
    pages = ["", None, "plain text", "<p>unclosed <b", "<<<>>> & &#0; <p", "<script>never closed", "<p>" * 3000 + "deep"]
    rows = spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert [found[i] for i in (0, 1, 2, 5, 6)] == ["", "", "plain text", "", "deep"]
    assert extract_main_text(rows.limit(0)).collect() == []


def test_links_and_title():
    page = parse_page(PAGE)
    assert (page.title, page.links) == ("T <x>", ["/", "/a?b&c"])


def test_derived_records_refer_to_their_response(spark):
    body = PAGE.format("article", "article").encode()
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\nX-A: 2\r\n\r\n" + body
    schema = "record_id string, target_uri string, warc_date string, payload_digest string, block binary"
    rows = [("<urn:1>", "http://a.example/", "2026-01-01T00:00:00Z", None, message), (None, None, None, "sha1:X", None)]
    table = spark.createDataFrame(rows, schema)
    records = derive_records(table).collect()
    assert len(records) == 4 and records == derive_records(table).collect()
    for record in records:
        headers, block = parse_record(bytes(record.record))
        assert headers.get("WARC-Refers-To") == record.refers_to
        assert headers["WARC-Block-Digest"] == record.block_digest == digest(block)
    metadata, conversion = (parse_record(bytes(r.record)) for r in records if r.refers_to)
    assert json.loads(metadata[1])["http-headers"]["x-a"] == "1, 2"
    assert metadata[0]["WARC-Source-Payload-Digest"] == digest(body)
    assert TEXT in conversion[1].decode()
    assert derive_records(table.limit(0)).collect() == []


def _chunked(body, size=7):
    parts = [body[i : i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;n=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def test_encoded_bodies():
    # Page bodies made up for the test, some of them cut off or not in the form their headers name.
    page = b"<p>Caf\xc3\xa9 and more words</p>" * 20
    raw = zlib.compressobj(wbits=-15)
    packed = gzip.compress(page)
    gz, chunks = {"content-encoding": "gzip"}, {"transfer-encoding": "chunked"}
    assert page_bytes(gz, packed) == page
    assert page_bytes(gz, packed + packed) == page + page
    assert page_bytes(gz, gzip.compress(b"")) == b""
    assert page_bytes({"content-encoding": "deflate"}, zlib.compress(page)) == page
    assert page_bytes({"content-encoding": "deflate"}, raw.compress(page) + raw.flush()) == page
    assert page_bytes(chunks, _chunked(page)) == page
    assert page_bytes(gz | chunks, _chunked(packed)) == page
    assert page_bytes({"content-encoding": "deflate, gzip"}, gzip.compress(zlib.compress(page))) == page
    assert page.startswith(page_bytes(gz, packed[:-12]))
    for headers in (gz, chunks, gz | chunks, {"content-encoding": "br"}, {}):
        assert page_bytes(headers, page) == page
        assert page_bytes(headers, b"") == b""


@pytest.mark.parametrize("charset", ["no-such-charset", "hex", "undefined", "", "utf-8"])
def test_compressed_response_becomes_text(spark, charset):
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}\r\nContent-Encoding: gzip\r\n\r\n"
    block = head.encode() + gzip.compress("<title>T</title><p>Café</p>".encode())
    rows = spark.createDataFrame(
        [("<urn:1>", "http://example.com/", "2026-03-01T00:00:00Z", None, block)],
        "record_id string, target_uri string, warc_date string, payload_digest string, block binary",
    )
    made = {r.warc_type: parse_record(bytes(r.record))[1] for r in derive_records(rows).collect()}
    assert made["conversion"].decode() == "Café"
    assert json.loads(made["metadata"])["title"] == "T"
