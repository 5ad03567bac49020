"""Main text of web pages, and the minimum cut that finds it. All pages are made up."""

from __future__ import annotations

import itertools
import random

import pytest

from tillroll.llm.html_text import extract_text, main_text, source_side

LONG = "This paragraph is long enough to look like part of an article, with a comma and a full stop at its end."


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(7)
    for _ in range(60):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(kept):
            return sum(max(s, 0) if not k else max(-s, 0) for s, k in zip(scores, kept)) + sum(w for a, b, w in edges if kept[a] != kept[b])

        assert cost(source_side(scores, edges)) == pytest.approx(min(map(cost, itertools.product((False, True), repeat=n))))


PAGES = {
    # semantic markup, a short paragraph, unclosed tags, references, and a tag inside a script
    f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar"><nav><ul><li><a href="/a">Home</a></li>
    <li><a href="/b">News</a></li></ul></nav><!-- ad --><div class="ad">Buy this now, it is cheap and very good for you and yours.</div><article><h1>A &amp; B</h1><p><b>Bold
    start<br><p>{LONG}</p><p>Short.</p></article><footer>&copy; 2024 Us</footer>""": f"A & B Bold start {LONG} Short.",
    # no semantic markup at all: a short line between paragraphs belongs to them, links do not
    f"""<div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div><div><p>{LONG}</p><p>Then.</p><p>{LONG}</p></div><div><a href=4>Imprint</a></div>""":
        f"{LONG} Then. {LONG}",
    # comments and related links inside the main element, a notice, and a form around everything
    f"""<form id=page><div class="cookie-notice"><p>{LONG}</p></div><main><header><h1>Title</h1></header><div class="post-content with-sidebar"><p>{LONG}</p>
    <ul><li>First point</li><li>Second point</li></ul></div><section id="comments"><p>{LONG}</p></section><aside>{LONG}</aside></main></form>""":
        f"Title {LONG} First point Second point",
    f"<p>{LONG}": LONG, "": "", "<p> </p>": "", "<script>only()": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_article_is_kept_and_the_rest_goes(html):
    assert main_text(html) == PAGES[html]


def test_very_long_and_deep_pages():
    many = main_text(f"<article>{f'<p>{LONG}</p><p>x</p>' * 5000}</article><footer>{'<p>y</p>' * 5000}</footer>")
    assert many.count(LONG) == many.count(" x") == 5000 and not many.endswith("y")
    assert main_text("<div>" * 20_000 + LONG) == LONG


def test_every_row_gives_a_row(spark):
    pages = spark.createDataFrame([(1, None, None, 3), (1, None, None, 3), (None, "u", f"<p>{LONG}é", 4)], "page_id long, url string, html string, n_chars int")
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in extract_text(pages).collect()) == [(0, LONG + "é", len(LONG) + 1), (1, "", 0), (1, "", 0)]
