"""Main text of pages that the tests make up."""

from __future__ import annotations

import html
import random

import pytest

from segwise.llm.page_text import main_text, page_texts

LONG = "Die Stadt plant, so heißt es, einen neuen Park; er öffnet im Mai."


def _page(rng, article: str, open_article: str = "<article>", close_article: str = "</article>") -> str:
    links = "".join(f"<li><a href='/{k}'>Topic {k}</a></li>" for k in range(rng.randrange(2, 9)))
    return (f"<!DOCTYPE html><html><head><title>A &amp; b</title><style>p{{}}</style><script>var t='</p>';</script></head><body class=\"has-sidebar\">"
            f"<nav><ul>{links}</ul></nav><!-- <p>hidden</p> --><div class='ad'>Buy now, pay later. Really!</div>{open_article}{article}{close_article}"
            f"<section id=\"comments\"><p>First! I, for one, liked it very much, thank you.</p></section><aside><p>More.</p></aside>"
            f"<form><p>Your name</p></form><footer>&copy; A company. All rights reserved, everywhere.</footer>" + rng.choice(["</body></html>", ""]))


def test_articles_come_back_whole():
    """Random blocks written as HTML and read back."""
    rng = random.Random(8)
    words = ["a", "été", "x<y", "R&D", "&lt;b&gt;", "end.", "\"so\"", "well,", "&am", "\U0001F600"]
    for _ in range(200):
        blocks = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 9, 60]))) for _ in range(rng.randrange(1, 9))]
        markup = ""
        for text in blocks:
            tag = rng.choice(["p", "h2", "li", "blockquote"])
            inner = html.escape(text).replace(" ", rng.choice([" ", "\n  ", "&nbsp;", " <b>", "</i> "]), 1)
            markup += f"<{tag}>{inner}" + ("" if tag == "p" and rng.random() < 0.3 else f"</{tag}>")
        assert main_text(_page(rng, markup)) == "\n".join(blocks)


def test_articles_without_an_element_of_their_own():
    body = "<h1>Park</h1>" + f"<p>{LONG * 3}</p>" * 4 + "<p>Short.</p>" + f"<p>{LONG}</p>"
    expected = "\n".join(["Park", *[LONG * 3] * 4, "Short.", LONG])
    assert main_text(_page(random.Random(9), body, "<div class='text'>", "</div><div><span>Terms</span></div>")) == expected


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("  ", ""), ("plain &amp; simple", "plain & simple"), ("<nav>Home</nav>", ""), ("a < b", "a < b"),
    ("<article><header><h1>T</h1><p>By A</p></header><p>Text<div class=ad>Buy</div><p>end", "T\nText\nend"),
    ("<article><p>one<br>two</p><article class='comment'><p>Nice</p></article></article>", "one two"),
    ("<article><p title=\"a>b\">x</p><p title='>y</p></article>", "x\ny"),
    ("<main>" + "<p>x" * 50_000, "\n".join(["x"] * 50_000)),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_pages_table(spark):
    rows = [(1, "u", "<p>é</p>", "t", 5), (1, "u", "<p>é</p>", "t", 5), (None, None, None, None, None)]
    found = page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string, n_chars int")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, "u", "é", 1), (1, "u", "é", 1), (None, None, "", 0)]
    assert page_texts(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
