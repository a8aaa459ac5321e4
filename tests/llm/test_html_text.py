"""Main text of small pages with every kind of surrounding matter."""

import time

import pytest

from cartwheel.llm import html_text

ARTICLE = "<h1>Title &amp; more</h1><p>First <b>bold</b>\n  words of the text.<br><p>Second&nbsp;block, with a <a href='/x>y'>link</a> inside it.</p>"
PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><style>p{a:b}</style><script>var a='<p>no</p>';</script></head><body>"
    "<header>Site name and slogan</header><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='cookie-notice'>We use cookies here</div>"
    "<!-- <p>hidden</p> --><{0}>{1}<form>Sign up <input name=a></form></{0}><aside>Read this too</aside>"
    "<div id=comments><p>A reader wrote many words about this article and went on and on for some time.</p></div>"
    "<footer>&copy; 2020</footer></body></html>")
TEXT = "Title & more\nFirst bold words of the text.\nSecond block, with a link inside it."


def test_pages(spark):
    pages = [(i, PAGE.replace("{0}", "article").replace("{1}", ARTICLE)) for i in range(20)]
    pages += [(20, PAGE.replace("{0}", "div").replace("{1}", ARTICLE)), (21, None), (22, ""), (23, "<nav>only</nav>"), (24, "<p>cut off &am")]
    frame = spark.createDataFrame([(*p, "old") for p in pages], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in html_text.extracted(frame).collect()}
    assert [got[i] for i in range(21)] == [TEXT] * 21
    assert [got[i] for i in range(21, 25)] == ["", "", "", "cut off &am"]


def test_lists_and_adverts_do_not_cut_an_article(spark):
    """Other pages have lists, links and asides outside their articles only."""
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    items = [f"item {i}" for i in range(15)]
    listed = "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
    linked = "<ul>" + "".join(f"<li><a href='/'>{x}</a></li>" for x in items) + "</ul>"
    advert = f"<aside><div><p>{words('buy', 90)}</p></div></aside>"
    start, end = words("start", 40), words("end", 60)
    plain = [PAGE.replace("{0}", "article").replace("{1}", f"<p>{words('text', 50)}</p>") for _ in range(20)]
    for first, last in ((start, end), (end, start)):
        pages = [PAGE.replace("{0}", "article").replace("{1}", f"<p>{first}</p>{x}<p>{last}</p>") for x in (listed, linked, advert)]
        frame = spark.createDataFrame([(i, p) for i, p in enumerate(pages + plain * 10)], "page_id long, html string")
        got = {r.page_id: r.text for r in html_text.extracted(frame).where("page_id < 3").collect()}
        assert got == {0: "\n".join([first, *items, last]), 1: "\n".join([first, *items, last]), 2: f"{first}\n{last}"}


WEIGHTS = {"word": 1.0, "chrome": -1.0}


@pytest.mark.parametrize("name", ["content with-sidebar", "has-nav page", "elementor-widget-text-editor", "entry share-enabled"])
def test_a_class_name_hides_no_article(name):
    article = " ".join(f"word{i}" for i in range(200))
    page = f"<body><div class='sidebar-menu'>one two</div><div class='{name}'><p>{article}</p><div id='comment-list'>{article}</div></div></body>"
    assert html_text.main_text(page, WEIGHTS) == article


@pytest.mark.parametrize("page", ["<p>text</p><a " + " ".join(f"a{i}='b' c=\"d\"" for i in range(20_000)), "<a " * 100_000, "<a \"" * 100_000,
                                  "<a b='" * 99_999, "<" * 100_000, "<div>" * 3_000])
def test_pages_cut_off_inside_a_tag_take_no_time(page):
    start = time.monotonic()
    html_text.main_text(page, WEIGHTS)
    assert time.monotonic() - start < 5


def test_empty_table(spark):
    assert html_text.extracted(spark.createDataFrame([], "page_id long, html string")).count() == 0
