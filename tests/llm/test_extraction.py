"""Main-text extraction: page reading, exact marginals, unseen layouts and odd pages."""

import itertools
import time

import numpy as np
import pytest

from reelflow.llm import extraction, markup
from reelflow.llm.sample_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return extraction.fit(labelled_pages())


# a made-up page with an unclosed tag, references, a script that holds markup, and parts inside the article
PAGE = """<html><head><title>No</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<header><a href=/>Site name</a></header><nav><ul><li><a href="/a">Menu one<li><a href="/b">Menu two</ul></nav>
<div class="cookie-banner">We use cookies.</div><article><h1>Fish &amp;  chips &#x2014; a story</h1>
<p>First line<br>second <b>bold</b>ly&nbsp;said.<p>Yes.<!-- <p>hidden</p> --><aside class="ad">Buy now!</aside>
<p title="a > b">A third one, 3 < 4, that goes on for some time about nothing much at all.</p></article>
<section id="comments"><h2>Comments</h2><p>I liked this story very much, thank you for it.</p></section>
<form><label>Your name</label><input></form><footer>&copy; Site</footer></body></html>"""


def test_a_page_keeps_its_article_only(model):
    assert model.extract([PAGE]) == [
        "Fish & chips — a story\n\nFirst line second boldly said.\n\nYes.\n\n"
        "A third one, 3 < 4, that goes on for some time about nothing much at all."]


def test_unseen_pages(model):
    trees = [markup.parse(page) for page in labelled_pages(300, seed=123)]
    likely, _ = model.marginals(extraction.plant(trees, model.vocabulary))
    is_text = extraction.plant(trees, {}).is_text == 1
    labels = np.concatenate([tree.labels for tree in trees])
    assert ((likely >= 0.5) == labels)[is_text].mean() > 0.985


def test_marginals_match_enumeration(model):
    tree = markup.parse("<div class=content><p>Some words here.</p><div class=ad>Buy</div></div><p>End")
    forest = extraction.plant([tree], model.vocabulary)
    scores = np.bincount(forest.nodes, model.weights[forest.features], len(tree.parents))
    total, on = 0.0, np.zeros(len(tree.parents))
    for classes in itertools.product((0, 1), repeat=len(tree.parents)):
        weight = np.exp(np.dot(scores, classes) + sum(
            model.links[forest.is_text[i], classes[tree.parents[i]], classes[i]] for i in range(1, len(classes))))
        total += weight
        on += weight * np.array(classes)
    assert np.allclose(model.marginals(forest)[0], on / total)


@pytest.mark.parametrize("unit", ["<", "<a ", "<!--", "&", '<a b="', "<b></i>", "</p>", "<script>", "<p>x", "<ul><li>"])
def test_broken_markup_takes_linear_time(model, unit):
    start = time.monotonic()
    model.extract([unit * (200_000 // len(unit))])
    assert time.monotonic() - start < 20


def test_every_page_gives_a_row(spark, model):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (None, "v", "", "y"), (3, "w", "plain text", "z"),
            (4, "l", "<article>" + "<p>Some long paragraph of words.</p>" * 40_000 + "</article>", "text")]
    got = extraction.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), model).collect()
    assert len(got) == 6 and all(r["n_chars"] == len(r["text"]) for r in got)
    assert {r["text"] for r in got if r["page_id"] in (2, None)} == {""}
    assert next(r["text"] for r in got if r["page_id"] == 4).count("\n\n") == 39_999
    assert extraction.main_texts(spark.createDataFrame([], "page_id long, url string, html string"), model).isEmpty()
