"""Main text: what belongs to an article and what does not, broken markup, odd pages."""

from __future__ import annotations

import re
from html import unescape

import pytest

from reelscore.llm.html_text import extract_main_text, main_text, page_texts

# Made-up page parts.
MENU = '<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>'
LONG = "This sentence belongs to the article and is long enough to count. " * 4


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<script>var a='</p>';</script>", ""),
    (f"<body>{MENU}<article><h1>T</h1><p>One  two<p>Three<br>four</article><footer>(c)</footer>", "T\nOne two\nThree four"),
    (f"<body><header>Site</header><div id=x><h2>T</h2><div><p>{LONG}</p><p>Short.</p></div></div><div class='comments'><p>{LONG}</p></div>",
     f"T\n{LONG.strip()}\nShort."),
    (f"<body><div class='cookie-notice'>Accept?</div><main><p><b>{LONG}<p>x &lt; y</main><form>Name</form>", f"{LONG.strip()}\nx < y"),
    (f"<body><div>{LONG}</div><div>{LONG}</div><ul><li><a href=1>{LONG}</a><li><a href=2>More</a></ul>", f"{LONG.strip()}\n{LONG.strip()}"),
])
def test_article_text(html, text):
    assert main_text(html) == text


STORY = "".join(f"<p>{LONG}</p>" for _ in range(6))
STORY_TEXT = "\n".join([LONG.strip()] * 6)
CONSENT = "We and our partners store data on your device. By reading on you agree to this. " * 3
SIDE = "<div><p>About this site</p><p>Written by many people.</p></div>"


@pytest.mark.parametrize("page", [
    "<html><body>{before}<div><h1>T</h1>{story}</div>{after}</body></html>",
    "<html><body><div>{before}<div><h1>T</h1>{story}</div>{after}</div></body></html>",
    "<body><div>Top line</div><div>{before}<div><h1>T</h1><div>{story}</div></div>{after}</div><div>Last line</div>",
    "<html><body>{before}<h1>T</h1>{story}{after}</body></html>",
    "{before}<div><h1>T</h1></div><div>{story}</div>{after}",
])
def test_boilerplate_without_telling_names(page):
    html = page.format(before=f"<div>{CONSENT}</div>{SIDE}", story=STORY, after="<div>Copyright 2020 Example Press</div>")
    assert main_text(html) == f"T\n{STORY_TEXT}"


@pytest.mark.parametrize(("page", "more"), [
    ("<html><head><title>Name</title><body><div><h1>T</h1>{}</div>", ""),
    ("<head><title>Name</title><h1>T</h1>{}", ""),
    ("<body><div class='content has-sidebar'><article><h1>T</h1>{}</article><div class='sidebar'><p>Side</p></div></div>", ""),
    ("<body><form action='/'><div>Top line</div><div><h1>T</h1>{}</div><input></form>", ""),
    ("<body><article><h1>T</h1>{}<ul><li><a href=1>One</a></li><li><a href=2>Two</a></li></ul></article>" + MENU[5:-6], "\nOne\nTwo"),
    ("<body><div><h1>T</h1>{}<ul><li><a href=1>One</a></li><li><a href=2>Two</a></li></ul></div>", "\nOne\nTwo"),
    ("<body><div id=a><h1>T</h1>{}</div><div class='related'><p>Other</p></div>", ""),
    ("<body><div>Top</div><div><h1>T</h1><section>{}</section><section><h2>S</h2><p>End.</p></section></div>", "\nS\nEnd."),
])
def test_article_text_is_never_left_out(page, more):
    assert main_text(page.format(STORY)) == f"T\n{STORY_TEXT}{more}"


SHORT = "A short report on the new bridge over the river, which opened on Monday morning."


@pytest.mark.parametrize(("page", "text"), [
    (f"<body><article><p>{SHORT}</p></article><div class='sidebar'><p>{LONG}</p><p>{LONG}</p></div>", SHORT),
    (f"<body><div class='post'><p>{SHORT}</p></div><div class='cookie'><p>{CONSENT}</p><p>{CONSENT}</p></div>", SHORT),
    (f"<body><div><h1>T</h1><div>{LONG}</div><div>{LONG}</div><div>The end.</div></div>", f"T\n{LONG}\n{LONG}\nThe end."),
    (f"<body><article><p>{LONG}</p><p class='social-policy'>{SHORT}</p><p>{LONG}</p></article>", f"{LONG}\n{SHORT}\n{LONG}"),
    (f"<body><div class='popup'><p>{LONG}</p></div>", LONG),
])
def test_names_of_blocks(page, text):
    assert main_text(page) == text.replace(" \n", "\n").strip()


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "text") == "text"
    assert len(main_text("<p>word word</p>" * 50_000).split("\n")) == 50_000


def test_rows_stay(spark):
    rows = [(1, None, "a"), (2, "<p>x", "b"), (2, "<p>x", "b")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert [(r.text, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()] == [("", 0), ("x", 1), ("x", 1)]


def test_registered_job_finds_every_article(spark, data_root):
    html = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    for row in page_texts(spark, f"{data_root}/sf0.01").collect():
        article = re.search("<article>(.*)</article>", html[row.page_id], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1)>", article.replace("<b>", "").replace("<br>", " "))
        lines = [" ".join(unescape(b).split()) for b in blocks]
        assert row.text == "\n".join(filter(None, lines))
