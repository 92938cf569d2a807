"""Main text of pages: held-out labelled pages, exact probabilities, and broken markup."""

from __future__ import annotations

import itertools

import numpy as np

from riskloom.llm.labelled_pages import MARK, labelled_pages
from riskloom.llm.page_text import Forest, add_page, default_model, extract_article_text, marginals


def text_of(page: str) -> str:
    return default_model().article_texts([page])[0]


def test_held_out_pages():
    pages = labelled_pages(count=300, seed=77)
    right = 0
    for page, text in zip(pages, default_model().article_texts(pages)):
        forest = Forest()
        add_page(forest, page)
        right += text == "\n".join(text for _, text in forest.texts if text.startswith(MARK))
    assert right >= 0.95 * len(pages)


def test_messages_equal_summing_over_all_states():
    forest = Forest()
    add_page(forest, "<div><p>a</p><ul><li>b<li>c</ul></div><p>d</p>")
    chance = np.random.default_rng(3)
    scores, pair = chance.normal(size=len(forest.parents)), chance.normal(size=(2, 2))
    total, holds, pairs = 0.0, np.zeros(len(scores)), np.zeros((2, 2))
    for states in itertools.product((0, 1), repeat=len(scores)):
        edges = [(states[parent], states[node]) for node, parent in enumerate(forest.parents) if node != parent]
        weight = np.exp(np.dot(states, scores) + sum(pair[edge] for edge in edges))
        total += weight
        holds += weight * np.array(states)
        for edge in edges:
            pairs[edge] += weight
    found = marginals(np.array(forest.parents), forest.levels(), scores, pair)
    np.testing.assert_allclose(found[0], holds / total)
    np.testing.assert_allclose(found[1], pairs / total)


def test_article_without_its_surroundings():
    page = """<!doctype html><html><head><title>No</title><style>p{}</style><script>var t = "</p><p>No</p>";</script></head><body>
      <header><h1>No</h1></header><nav><a href="/x">No</a></nav><div class="cookie-banner">No</div>
      <main><h1>A  title</h1><p>Fish &amp; chips&nbsp;<b>cost</b>\n5&euro;.<br>Really.<!-- <p>No</p> -->
      <div class="advert">No</div><ul><li>One<li>Two <a href="y">link</a></ul><form>No<input></form><p>!</p></main>
      <aside>No</aside><section id="comments"><p>No, this is a long comment by a reader, who goes on and on.</p></section>
      <footer>No</footer></body></html>"""
    assert text_of(page) == "A title\nFish & chips cost 5€. Really.\nOne\nTwo link\n!"


def test_broken_markup_keeps_what_can_be_read():
    assert text_of("<article><p>One<p>Two</div></b></article><footer>No") == "One\nTwo"
    assert text_of("<article><p>1 < 2 & 3 &amp</p><p>cut <a href='x") == "1 < 2 & 3 &\ncut"
    assert text_of("<article><p>a</p><!-- open <p>b</p>") == "a"
    assert text_of("<article>" + "<div>" * 8 + "deep") == "deep"
    assert text_of("<div>" * 3000 + "<footer>No") == ""
    assert len(text_of("<article><p>" + "<a " * 300_000)) == 0


def test_odd_rows(spark):
    rows = [(1, None, "x", 1), (2, "", "y", 2), (3, " <p> </p> ", "z", 3), (4, "<article><p>" + "ab " * 100_000, None, 4)]
    pages = spark.createDataFrame([*rows, rows[3]], "page_id long, html string, text string, chances long")
    found = sorted((row.page_id, len(row.text), row.chances) for row in extract_article_text(pages).collect())
    assert found == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 299_999, 4), (4, 299_999, 4)]
    assert extract_article_text(pages.limit(0)).collect() == []
