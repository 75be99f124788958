"""Main text of made-up pages, and archives read back."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickcast.llm.main_text import extract_main_text, main_text
from clickcast.llm.web_archive import merge_captures, merge_runs, read_archives, url_key, write_archives
from tests.llm.conftest import prose

FIRST, SECOND, THIRD = (f"{prose(i, 40)}, {prose(i + 9, 20)}." for i in (1, 2, 3))


@pytest.mark.parametrize("body", [
    "<article><h1>Title</h1><p>{0}</p><p>{1}<p>{2}</article>",
    "<div id=content><h1>Title</h1><p>{0}</p><p>{1}</p><p>{2}</p></div>",
    "<main><section><h1>Title</h1><p>{0}</p></section><section><p>{1}</p><p>{2}</p></section></main>",
])
def test_article_is_kept_and_furniture_left_out(body):
    page = f"""<html><head><title>No</title><style>p{{}}</style></head><body><header><p>{prose(20, 30)}</p></header>
        <nav><ul><li><a href=/>{prose(21, 30)}</a></li></ul></nav><div class="cookie-notice"><p>{prose(22, 40)}</p></div>
        {body.format(FIRST, SECOND, THIRD)}<aside><p>{prose(23, 60)}</p></aside><form><p>{prose(24, 60)}</p></form>
        <div class="comments"><p>{prose(25, 90)}, {prose(26, 90)}</p></div><script>var x = "<p>no</p>";</script>
        <footer><p>{prose(27, 50)}</p></footer></body></html>"""
    assert main_text(page) == "\n".join(["Title", FIRST, SECOND, THIRD])


@pytest.mark.parametrize("wrapped", [
    "<div class='content-sidebar-wrap'><main>{0}</main><div class='sidebar'>{1}</div></div>",
    "<div class='layout has-sidebar'><div>{0}</div><div class='sidebar'>{1}</div></div>",
    "<form action=/><div class='nav-menu'>{1}</div><div>{0}</div></form>",
    "<div class='page-with-related'><article>{0}</article><div class='related'><article>{1}</article></div></div>",
    "<div class='site-banner-layout'><article>{0}</article></div><div id='comments'><p>{2}</p><p>{2}</p></div>",
    "<div>{0}</div><div class='cookie-notice'><p>{2}</p></div>",
])
def test_what_wraps_the_article_is_no_furniture(wrapped):
    page = wrapped.format(f"<p>{FIRST}</p><p>{SECOND}</p>", f"<p>{prose(30, 20)}</p>", prose(31, 400))
    assert main_text(f"<html><body>{page}</body></html>") == f"{FIRST}\n{SECOND}"


@pytest.mark.parametrize("furniture", ["<div class='sidebar'>{0}</div>", "<div class='advert'>{0}</div>", "<form class='signup'>{0}</form>",
                                       "<div id='footer'>{0}</div>", "<div class='newsletter'><form>{0}</form></div>"])
@pytest.mark.parametrize("around", ["{0}", "<div class='layout has-sidebar'>{0}</div>", "<form>{0}</form>"])
def test_short_articles_come_without_long_furniture(furniture, around):
    article = f"{prose(40, 12)}."
    long = furniture.format(f"<p>{prose(41, 80)}, {prose(42, 80)}.</p><p>{prose(43, 90)}.</p>")
    for page in (f"<div><p>{article}</p></div>{long}", f"{long}<div class='text'><p>{article}</p></div>"):
        assert main_text(f"<html><body>{around.format(page)}</body></html>") == article


def test_long_pages_are_taken_whole():
    paragraphs = [f"{prose(i, 50)}." for i in range(3000)]
    assert main_text("<nav>menu</nav><div>" + "".join(f"<p>{p}</p>" for p in paragraphs) + "</div>") == "\n".join(paragraphs)


def test_blocks_of_page_builders_are_kept():
    block = "<div class='elementor-widget elementor-widget-text'><div class='elementor-widget-container'><p>{}</p></div></div>"
    assert main_text("<div>" + "".join(map(block.format, ("Title", FIRST, SECOND, THIRD))) + "</div>") == "\n".join(["Title", FIRST, SECOND, THIRD])


def test_references_white_space_and_odd_pages():
    assert main_text("<article><p> a &amp;\n <b>b</b><br>c&nbsp;&eacute; </p>d</article>") == "a & b c é\nd"
    assert [main_text(x) for x in (None, "", "<nav>menu</nav>", "<p", "<!-- x -->")] == [""] * 5
    assert main_text("plain text") == "plain text"
    assert main_text("<div>" * 3000 + FIRST) == FIRST


def test_every_page_has_a_row(spark):
    rows = [(1, "u", f"<p>{FIRST}</p>", 5), (1, "u", None, 6), (None, None, "", 7)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted(r["n_chars"] for r in found) == [0, 0, len(FIRST)]


def test_runs_merge_in_order():
    rng = random.Random(1)
    for k in (0, 1, 2, 5, 8):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 30))) for _ in range(k)]
        assert [runs[run][place] for run, place in merge_runs(runs)] == sorted(x for run in runs for x in run)


def test_url_keys(spark):
    urls = ["HTTP://www.Example.com/A?b=1#c", "https://u@a.b.example.org", None, "no url"]
    keys = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(url_key(F.col("u"))).collect()]
    assert keys == ["com,example)/a?b=1", "org,example,b,a)", ")", ")no url"]


def test_archives_round_trip(spark):
    shared = "<p>" + "same " * 40
    rows = [(i, f"https://h{i % 3}.example/é {i}\r\nX: 1", shared if i % 4 == 0 else f"page {i}" if i % 4 == 1 else "short", i % 5) for i in range(60)]
    rows += [(None, None, None, 0), (7, "https://h.example/", prose(3, 5000), 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at long").repartition(4)
    found = merge_captures(read_archives(write_archives(pages))).orderBy("part", "place").collect()
    assert len(found) == len(rows)
    keys = [(r["url_key"], r["captured_at"], -1 if r["page_id"] is None else r["page_id"]) for r in found]
    assert keys == sorted(keys)
    expected = sorted((-1 if i is None else i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                       "revisit" if h == shared and i else "response") for i, _, h, _ in rows)
    assert sorted((-1 if r["page_id"] is None else r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"]) for r in found) == expected
    assert {r["refers_to"] for r in found if r["record_type"] == "revisit"} == {0}
    assert merge_captures(read_archives(write_archives(pages.limit(0)))).count() == 0
