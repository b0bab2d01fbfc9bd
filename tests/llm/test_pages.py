"""Web pages: main text and archive conversion."""

from __future__ import annotations

import gzip
import hashlib
import time
from base64 import b32encode

import pytest

from postwash.llm import archives, page_text
from postwash.session import run_folder

PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body class="with-sidebar">
<header><h2>Site</h2></header><nav><ul><li>Home</li></ul></nav><div class="post-12 body"><h1>A &amp; B</h1>
<p>One <b>two</b>&nbsp;
three<br>four<p>a < b<!-- no --><div class="ad">Buy</div><form>Mail</form></div>
<div class="comments"><p>{comments}</p></div><footer>&copy;</footer></body></html>"""


def test_main_text_follows_the_host(spark):
    pages = spark.createDataFrame(
        [(i, "https://a.example/x", PAGE.format(comments="c " * 200)) for i in range(3)]
        + [(3, None, None), (4, "https://b.example", ""), (5, "nonsense", "plain text")],
        "page_id long, url string, html string")
    found = {row.page_id: row for row in page_text.main_text(pages).collect()}
    assert found[0].text == "A & B\n\nOne two three four\n\na < b" and found[0].n_chars == len(found[0].text)
    assert [found[i].text for i in (3, 4, 5)] == ["", "", "plain text"]
    assert page_text.main_text(pages.limit(0)).count() == 0


def test_all_of_an_article_is_kept(spark):
    """The pages are made up for this test."""
    parts = ('<h1>Title</h1><section class="intro"><p>Intro</p></section><div class="body"><p>{0}</p></div>'
             '<div class="share">Share</div><article class="comment"><p>Nice</p></article>').format("long " * 99)
    bodies = [f'<nav>Home</nav><article class="post tag-a">{parts}</article><div>Elsewhere</div>',
              f'<main><h1>Above</h1><article>{parts}</article></main>',
              f'<article class="a">One</article><article class="b">{parts}</article>',
              f'<div class="menu">Home</div><div class="page">{parts}</div>']
    pages = spark.createDataFrame([(i, f"https://{i}.example/", f"<html><body>{body}</body></html>")
                                   for i, body in enumerate(bodies)], "page_id long, url string, html string")
    whole = "Title\n\nIntro\n\n" + " ".join(["long"] * 99)
    assert [row.text for row in page_text.main_text(pages).orderBy("page_id").collect()] == [
        whole, f"Above\n\n{whole}", f"One\n\n{whole}", whole]


def body(content):
    return f"<html><body>{content}</body></html>"


LONG = "long " * 60


@pytest.mark.parametrize("content, expected", [
    ('<article><header class="entry-header"><h1>Title</h1></header><p>One</p></article>', ["Title", "One"]),
    ('<article><p>One</p><svg class="icon"/><p>Two</p><svg><title>no</title></svg></article>', ["One", "Two"]),
    ("<article><p title=it's>One</p><p>Two isn't lost</p></article>", ["One", "Two isn't lost"]),
    ('<article><div class="related-work">A</div><div class="market-share">B</div>'
     '<div id="privacy-notice-history">C</div><div class="related-posts">no</div><div class="social-share">no</div></article>',
     ["A", "B", "C"]),
    (f'<div class="story"><p>{LONG}</p></div><div class="col-right"><a href="/">Home</a> <a href="/b">News</a></div>',
     [LONG.strip()]),
    (f'<h1>Title</h1><div class="story"><p>{LONG}</p></div>', ["Title", LONG.strip()]),
    ("<p>a < b <3</p><!-- no --><p>c<br/>d</p><script>if (a</b) '<p>no</p>'</script>", ["a < b <3", "c d"]),
    ("<p>One</p><noscript><p>Two</p>", ["One", "Two"]),
])
def test_text_of_a_page(content, expected):
    """The pages are made up for this test."""
    assert page_text.text_of(body(content)).split("\n\n") == expected


def test_a_side_column_is_known_by_its_repetition(spark):
    """The pages are made up; the host uses nothing but ``div``, and no telling names."""
    page = '<div class="a"><div class="b{0}"><h1>{0}</h1><p>{1}</p></div><div class="c"><p>About this site</p></div></div>'
    pages = spark.createDataFrame([(i, "https://a.example/", body(page.format(i, LONG))) for i in range(3)],
                                  "page_id long, url string, html string")
    found = page_text.main_text(pages.union(pages)).orderBy("page_id").collect()
    assert [row.text for row in found] == [f"{i // 2}\n\n{LONG.strip()}" for i in range(6)]


@pytest.mark.parametrize("piece", ['<p title="x>a', "<p title='>", "<", "<!--", "<a b=", "<div>", "</div><div>", "<svg>",
                                   "<noscript><div>", "<p a=\"'>", "&", "<!", "<template "])
def test_time_grows_with_the_length_of_broken_pages(piece):
    """A megabyte is read in seconds, where looking ahead from every tag would take hours."""
    begin = time.perf_counter()
    page_text.text_of(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - begin < 20


def _block(number, payload):
    return b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\n" % number + payload


def test_both_arc_versions_become_warc(spark):
    """Payloads hold line ends and header look-alikes, so only declared lengths separate records."""
    one, two = b"\r\n\r\nWARC/1.0\r\n\r\n", "é\n".encode()
    lines = {1: ("URL IP-address Archive-date Content-type Archive-length", "u:1 1.2.3.4 20200102030405 text/html %d"),
             2: ("URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
                 "Archive-length", "u:2 1.2.3.4 20200102 text/html 200 - - 0 f %d")}
    rows = []
    for version, records in ((1, [(4, one), (2, two)]), (2, [(3, one), (1, b""), (9, two)])):
        names, line = lines[version]
        about = f"{version} 0 test\n{names}\n"
        data = f"filedesc://f 0.0.0.0 20200101000000 text/plain {len(about)}\n{about}".encode()
        for number, payload in records:
            block = _block(number, payload)
            data += b"\n" + (line % len(block)).encode() + b"\n" + block
        rows.append((bytearray(data),))
    folder = run_folder(spark, "test-archives")
    archives.write_archive(spark.createDataFrame(rows, "value binary").repartition(2), f"{folder}/arc", "\n")
    archives.convert(spark, f"{folder}/arc", f"{folder}/warc")
    digest = lambda data: b32encode(hashlib.sha1(data).digest()).decode()
    assert sorted(tuple(row) for row in archives.catalogue(spark, f"{folder}/warc").collect()) == [
        (1, 0, digest(b""), "response", None), (2, len(two), digest(two), "response", None),
        (3, len(one), digest(one), "response", None), (4, len(one), digest(one), "revisit", 3),
        (9, len(two), digest(two), "revisit", 2)]
    files = spark.read.format("binaryFile").load(f"{folder}/warc").collect()
    assert all(gzip.decompress(row.content).endswith(b"\r\n\r\n") for row in files)
