"""Article texts of web pages whose markup is incomplete or differs within a host."""

import time

import pytest

from headwire.llm import html_text


@pytest.mark.parametrize("page", [
    "<article><p class=promo>Ad<p>One<p>Two</article>",
    "<article><ul><li class=share>Ad</ul><p>One<p>Two</article>",
    "<article><ul><li class=share>Ad<li>One</ul>Two</article>",
    "<article><dl><dt class=ad>Ad<dd>One</dl>Two</article>",
    "<table><tr class=ad><td>Ad<tr><td class=sidebar>Ad<td>One</table>Two",
    "<table><tbody class=ad><tr><td>Ad<tbody><tr><td>One</table>Two",
    "<html><head><meta charset=utf-8><title>Ad</title><body><p>One<p>Two",
    "<div><embed class=ad><p>One</div><div class=ad><ul><li>Ad</div><div>Two",
])
def test_elements_without_end_tags_end_where_the_next_begins(page):
    assert [text for _, text in html_text.blocks(page)] == ["One", "Two"]


def test_only_what_the_host_repeats_is_cut_around_the_elected_place(spark):
    page = "<body><div>Our site</div><article><h1>Title {0}</h1><p>Lead {0}</p><div class=content>{1}</div></article>"
    other = "<body><div>Our site</div><div class=story>Another layout</div><article><div class=content>End</div></article>"
    rows = [(i, "http://h.example/1", page.format(i, f"text {i} " * 40)) for i in range(12)] + [(50, "http://h.example/2", other)]
    got = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nLead {i}\n" + (f"text {i} " * 40).strip() for i in range(12)} | {50: "Another layout\nEnd"}


def test_a_form_around_the_page_is_its_frame():
    article = "<div class=content><p>" + "word " * 50 + "</p></div>"
    login = "<form><label>Name</label><div>Log in</div></form>"
    want = ("word " * 50).strip()
    for page in (f"<body><form id=page>{article}</form>", f"<body><form id=page><div>{article}</div></form>", f"<body>{article}{login}"):
        assert html_text.main_text(page, None) == want
    assert html_text.main_text("<body><form>Subscribe to our letter</form>", None) == ""


@pytest.mark.parametrize("tag", ["<div>", "<svg>", "<p><b>", "<form>", "<ul><li>"])
def test_pages_of_unclosed_tags_take_seconds(tag):
    started = time.perf_counter()
    text = html_text.main_text("<body>" + f"{tag}word " * 20_000, None)
    assert time.perf_counter() - started < 60
    assert tag == "<form>" or text.count("word") == 20_000


def test_an_empty_table_gives_an_empty_result(spark):
    assert html_text.page_texts(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
