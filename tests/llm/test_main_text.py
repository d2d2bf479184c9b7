"""Main text of web pages. All pages here are made up for the tests."""

from itertools import product

import numpy as np
import pytest

from cartwheel.llm.main_text import Extractor, _marginals, extract_main_text, fit_extractor, leaf_blocks, main_blocks
from cartwheel.llm.sample_pages import labelled_pages

PAGES = "page_id long, html string, main_text string, _html int"  # the last two clash with names that the operator uses

NEWS = """<!DOCTYPE html><html><head><title>Bridge</title><style>p{}</style></head><body>
<header id="masthead"><a href="/">The Daily</a><nav><ul><li><a href=/a>World</a><li><a href=/b>Sport</a></ul></nav></header>
<div class="cookie-banner">We use cookies. <button>Accept</button></div>
<main><article><h1>New bridge&nbsp;opens &amp; traffic
 moves</h1><p>The old bridge had stood for <b>ninety</b> years.<br>It was closed in May.
<p>Crews worked at night, &ldquo;when it was cool&rdquo;.</p><script>if (a < b) document.write("<p>no</p>")</script>
<div class="ad-slot"><p>Buy new tyres today, only this week!</p></div>
<aside class="related"><h3>Read next</h3><ul><li><a href=/c>Older bridges of the county</a></li></ul></aside>
<p>Tolls will be paid by card.</p></article>
<section id="comments"><h2>2 comments</h2><div class="comment"><p>I drove over it this morning. It was a smooth ride, and the view is great.</p></div>
<div class="comment"><p>Why no lane for bicycles?</p></div><form><label>Your comment</label><textarea>text</textarea></form></section></main>
<footer>&copy; The Daily. All rights reserved.</footer></body></html>"""
BLOG = """<body><div id="top-menu"><a href=/>Home</a> | <a href=/about>About</a></div>
<div class="sidebar"><p>I am a baker who writes about bread and about the weather.</p></div>
<div class="post-content"><h2>How to keep a starter</h2><p>Feed it once a day.</p><ul><li>Flour</li><li>Water, not too cold</li></ul>
<!-- <p>draft</p> --><blockquote><p>Bread is patience.</p></blockquote></div>
<div id="newsletter"><p>Get my letters every month.</p><input><button>Join</button></div><div class="footer"><p>Made by hand.</p></div>"""


@pytest.fixture(scope="module")
def extractor():
    return fit_extractor(labelled_pages())


def test_articles_of_different_layouts(extractor):
    assert main_blocks(NEWS, extractor) == ["New bridge opens & traffic moves", "The old bridge had stood for ninety years. It was closed in May.", "Crews worked at night, “when it was cool”.", "Tolls will be paid by card."]
    assert main_blocks(BLOG, extractor) == ["How to keep a starter", "Feed it once a day.", "Flour", "Water, not too cold", "Bread is patience."]


def test_accuracy_on_pages_it_has_not_seen(extractor):
    found = missed = wrong = 0
    for page, text in labelled_pages(300, seed=5):
        got, true = main_blocks(page, extractor), [" ".join(x.split()) for x in text.split("\n\n")]
        found += len(set(got) & set(true))
        missed += len(set(true) - set(got))
        wrong += len(set(got) - set(true))
    assert missed < 0.03 * found
    assert wrong < 0.02 * found


@pytest.mark.parametrize(("page", "blocks"), [
    ("", []), ("  \n", []), ("plain text & more", ["plain text & more"]), ("a < b &lt; c<", ["a < b < c<"]), ("<p>one<p>two</div></p>three", ["one", "two", "three"]),
    ("<p>a<!-- <p>x --> b<!-->c", ["a bc"]), ("<p title='1>0'>a</p><SCRIPT>x</SCRIPT >b<style>never closed <p>c", ["a", "b"]), ("<ul><li>a<ul><li>b<li>c</ul>d</ul>e", ["a", "b", "c", "d", "e"]),
    ("<p>cut off <a href='x", ["cut off"]), ('<p title=5">a stray "quote"</p>', ['a stray "quote"']), ("<textarea><p>no</textarea>yes<titles>too", ["yestoo"]), ("<div>" * 3000 + "deep", ["deep"]),
])
def test_blocks(page, blocks):
    assert [x.text for x in leaf_blocks(page)] == blocks


def test_best_labels_and_their_chances_by_trying_all():
    rng = np.random.default_rng(4)
    scores, first, turns = rng.normal(size=(2, 5, 2)), rng.normal(size=2), rng.normal(size=(2, 2))
    inside = np.arange(5) < np.array([[5], [3]])
    chance, pairs = _marginals(scores, inside, first, turns)
    expected, expected_pairs = np.zeros_like(chance), np.zeros((2, 2))
    for page, size in enumerate((5, 3)):
        ways = list(product((0, 1), repeat=size))
        weights = np.exp([first[w[0]] + sum(scores[page, i, x] for i, x in enumerate(w)) + sum(turns[a, b] for a, b in zip(w, w[1:])) for w in ways])
        for way, weight in zip(ways, weights / weights.sum()):
            for i, label in enumerate(way):
                expected[page, i, label] += weight
            for a, b in zip(way, way[1:]):
                expected_pairs[a, b] += weight
    assert np.allclose(chance, expected)
    assert np.allclose(pairs, expected_pairs)
    for _ in range(50):
        weights, first, turns = {f"in h{i}": float(rng.normal()) for i in range(1, 7)}, rng.normal(size=2).tolist(), rng.normal(size=(2, 2)).tolist()
        order = rng.integers(1, 7, 6)
        ways = list(product((0, 1), repeat=6))
        best = max(ways, key=lambda w: first[w[0]] + sum(weights[f"in h{h}"] * x for h, x in zip(order, w)) + sum(turns[a][b] for a, b in zip(w, w[1:])))
        page = "".join(f"<h{h}>{i}</h{h}>" for i, h in enumerate(order))
        assert main_blocks(page, Extractor(weights, first, turns)) == [str(i) for i, x in enumerate(best) if x]


def test_tables_with_odd_rows(spark, extractor):
    long = "<article>" + "<p>One more sentence of a long page.</p>" * 20_000 + "</article>"
    rows = [(1, NEWS), (1, NEWS), (None, BLOG), (3, None), (4, ""), (5, "<nav><a href=/>Home</a></nav>"), (6, long)]
    found = extract_main_text(spark.createDataFrame([(*r, "x", 0) for r in rows], PAGES).repartition(3), extractor).collect()
    texts = sorted((r.page_id or 0, r.main_text) for r in found)
    news, blog = ("\n\n".join(main_blocks(x, extractor)) for x in (NEWS, BLOG))
    assert texts == [(0, blog), (1, news), (1, news), (3, ""), (4, ""), (5, ""), (6, "\n\n".join(["One more sentence of a long page."] * 20_000))]
    assert extract_main_text(spark.createDataFrame([], PAGES), extractor).collect() == []
