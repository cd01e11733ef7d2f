"""Archives round trip exactly; extraction keeps the article and nothing else."""

from __future__ import annotations

import gzip
import io

import pytest

from bursa.llm import archives, extraction

PAGES = "page_id long, url string, html string"


def test_archives_return_every_page(spark):
    big = "<p>é</p>" * 400_000
    rows = [(1, "http://a/ b", "same"), (2, None, "same"), (9, "u", "same"), (3, "ü", None), (4, "u", ""), (5, "u", big), (6, "u", "WARC/1.1\r\n\r\n"), (None, "u", "same")]
    got = archives.read_archives(archives.write_archives(spark.createDataFrame(rows, PAGES))).collect()
    by_id = {r.record_id: r for r in got}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data, r = (html or "").encode(), by_id[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), archives.sha1_base32(data))
        original = 9 if html == "same" else 4 if not html else page
        assert (r.record_type, r.refers_to) == (("response", None) if page == original else ("revisit", original))
        assert r.payload == (data if page == original else None)


def test_members_are_plain_gzip_and_damage_is_found():
    one = archives.encode_record(1, "u", b"x" * 3_000_000, None, "2025-01-01T00:00:00Z")
    two = archives.encode_record(2, "u", b"", 1, "2025-01-01T00:00:00Z")
    assert gzip.decompress(one + two).count(b"WARC/1.1\r\n") == 2
    assert [r["refers_to"] for r in archives.read_records(io.BytesIO(one + two).read)] == [None, 1]
    with pytest.raises(ValueError):
        list(archives.read_records(io.BytesIO(one[:-20]).read))
    wrong = gzip.compress(gzip.decompress(one).replace(b"xx\r\n\r\n", b"xy\r\n\r\n"))
    with pytest.raises(ValueError, match="digest"):
        list(archives.read_records(io.BytesIO(wrong).read))


def test_archiving_an_empty_table(spark):
    assert archives.read_archives(archives.write_archives(spark.createDataFrame([], PAGES))).count() == 0


ARTICLE = "<h1>Title &amp; more</h1><p><b>First  line<br>goes\non.<p>Second <a href='x>y'>link</a>ed.</p><ul><li>one<li>two</ul>"
TEXT = "Title & more\n\nFirst line goes on.\n\nSecond linked.\n\none\n\ntwo"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><body><nav><a href=/>Home</a></nav><!-- <p>no --><article>{ARTICLE}</article><footer>&copy; me</footer>",
        f"<body><div class='menu'><a>x</a></div><div id=main>{ARTICLE}<div class='comments'><p>I disagree, and at length.</div></div><script>'<p>'</script>",
        f"<header><p>Site</header><main><form><p>Sign up</form><header>{ARTICLE}</header><style>p{{}}</style></main><aside><p>More</aside>",
        f"<nav><a>Home</a></nav><form id=page><div class='sidebar'><p>More</div><div>{ARTICLE}</div><input></form><footer>me</footer>",
        f"<div class=share><div>{ARTICLE}</div></div><div class='comments'><p>{'I disagree. ' * 50}<p>So do I.</div>",
        ARTICLE,
    ],
)
def test_article_is_extracted_whole(page):
    assert extraction.main_text(page) == TEXT


@pytest.mark.parametrize("page, text", [(None, ""), ("", ""), ("<p", ""), ("a < b", "a < b"), ("<div>" * 5000 + "deep", "deep"), ("</p></div>x", "x"), ("<form><p>Sign up</p><input></form>", "")])
def test_odd_pages(page, text):
    assert extraction.main_text(page) == text


def test_extraction_keeps_other_columns(spark):
    rows = spark.createDataFrame([(1, "u", "<p>a</p>"), (None, None, None)], PAGES).selectExpr("*", "'old' as text")
    assert sorted(map(tuple, extraction.extract_text(rows).collect()), key=str) == [(1, "u", "a"), (None, None, "")]
    assert extraction.extract_text(rows.limit(0)).count() == 0
