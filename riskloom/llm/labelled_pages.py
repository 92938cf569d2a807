"""Web pages in which it is known which texts belong to the article.

They are arranged from the parts that pages commonly have, in many layouts, and
made up for training. Only the shape of a text matters there, so texts repeat a
single word. Texts of the article begin with ``MARK``.
"""

from __future__ import annotations

import random

MARK = "+"

# Elements that hold an article, with their attributes.
ARTICLES = [
    "article", "main", 'div role="main"', 'div class="content"', 'div id="main-content"', 'div class="post-body"',
    'div class="entry"', 'section class="story"', 'div id="article"', 'div class="text"', 'td class="body"', "div", "section"]

# Elements of an article that hold its text; a slash parts an element from the one inside it.
PARTS = ["p"] * 12 + ["h1", "h2", "h3", "ul/li", "ol/li", "blockquote", "blockquote/p", "pre", "table/tr/td", "figure/figcaption",
                      "dl/dt", "dl/dd", "div", "div/p", "section/p", 'div class="text"', 'p class="lead"', "section/h2"]

# Elements around an article or inside it that do not belong to it.
EXTRAS = [
    "nav/ul/li/a", 'div class="menu"/ul/li/a', 'div id="nav"/a', 'ul class="breadcrumbs"/li/a', 'div role="navigation"/a',
    'div class="pagination"/a', 'nav class="toc"/ol/li/a', "header", "header/h1", "header/p", 'div class="header"', 'div id="header"/h1',
    'div id="masthead"/p', 'div class="banner"/p', 'div role="banner"', "footer", "footer/p", 'div class="footer"/p', 'div id="footer"',
    'div role="contentinfo"/p', 'p class="copyright"', "aside", "aside/p", "aside/ul/li/a", 'div class="sidebar"/p',
    'div id="sidebar"/ul/li/a', 'div class="widget"/p', 'div class="related"/ul/li/a', 'section class="recommended"/h3',
    'div class="cookie-notice"/p', 'div class="notice"', 'div id="consent"/p', 'div class="alert"/p', 'div role="alert"',
    'div class="popup modal"/p', "dialog/p", "noscript/p", 'div class="ad"', 'div class="ads"/p', 'div class="advert"/p',
    'div id="advertisement"', 'aside class="sponsored"/p', 'div class="promo"/p', "form", "form/p", "form/div", "form/button", "button",
    "select/option", 'div class="newsletter subscribe"/p', 'div class="search"/form', 'div class="login"/form/p',
    'div class="share social"/a', 'section id="comments"/p', 'div class="comments"/div class="comment"/p',
    'ol class="comment-list"/li/p', 'div class="comment"', 'div id="replies"/p', 'section class="comments"/h2']

# Elements that say nothing about what they hold.
WRAPPERS = ["div", 'div class="container"', 'div class="wrapper"', 'div class="row"', 'div id="page"', "table/tr/td"]


def element(path: str, inside: str) -> str:
    """The nested elements of ``path`` around some HTML."""
    for tag in reversed(path.split("/")):
        inside = f"<{tag}>{inside}</{tag.split()[0]}>"
    return inside


def labelled_page(chance: random.Random) -> str:
    """One page in a random layout."""
    def text(mark: str = "") -> str:
        words = "word " * chance.choice([1, 1, 2, 3, 5, 8, 13, 30, 60])
        return mark + words.strip() + chance.choice(["", ".", ".", "!"])

    def wrapped(inside: str) -> str:
        for _ in range(chance.choice([0, 0, 0, 1, 2, 5])):
            inside = element(chance.choice(WRAPPERS), inside)
        return inside

    def extras(most: int) -> list[str]:
        return [wrapped(element(chance.choice(EXTRAS), text())) for _ in range(chance.randint(0, most))]

    parts = [element(chance.choice(PARTS), text(MARK)) for _ in range(chance.randint(1, 12))]
    for extra in extras(2):
        parts.insert(chance.randint(0, len(parts)), extra)
    if chance.random() < 0.2:  # a paragraph that the page never closes
        parts.insert(0, f"<p><b>{text(MARK)}<br>")
    body = wrapped("".join([*extras(4), element(chance.choice(ARTICLES), wrapped("".join(parts))), *extras(4)]))
    return f"<html><body>{''.join(extras(2))}{body}{''.join(extras(2))}</body></html>"


def labelled_pages(count: int, seed: int) -> list[str]:
    chance = random.Random(seed)
    return [labelled_page(chance) for _ in range(count)]
