"""The main text of web pages, by a graphical model over each page's element tree.

Every block element and every text of a page is a node that either holds text
of the article or doesn't. Elements around a single node can't differ from it and
are merged with it. What a node is called and how its text looks favours one or
the other; a potential between parent and child ties neighbours, so the
evidence of a footer reaches all that is in it. Sum-product messages from the
leaves up and from the root down give each node's exact probability. The
weights are fitted to pages whose texts are labelled.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.labelled_pages import MARK, labelled_pages
from riskloom.llm.text_arrays import slices, with_columns

# Comments, elements whose text is never shown, declarations and tags. Each runs to the end if it isn't closed.
_MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)
      |<(script|style|title|template|textarea|svg|iframe)\b(?:.*?</\1\s*>|.*)
      |<[!?][^>]*>?
      |</?[a-z](?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+>?""", re.I | re.S | re.X)
_NAME = re.compile(r"</?([^\s/>]+)")
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""", re.I)

# Elements that run inside a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# A new element of the first kinds ends an open one of the second kinds, unless one of the third lies between.
ENDS = {name: (set(ended.split()), set(limits.split())) for names, ended, limits in [
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("td th", "td th", "tr table"),
    ("tr", "tr", "table"), ("option", "option", "select")] for name in names.split()}


@dataclass
class Forest:
    """The element trees of some pages: parents come before their children, and a root's parent is itself."""
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)  # the nodes that are texts, in page order

    def levels(self) -> list[np.ndarray]:
        """The nodes of each depth."""
        return np.split(np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))[:-1])

    def add(self, parent: int | None, features: tuple[str, ...]) -> int:
        node = len(self.parents)
        self.parents.append(node if parent is None else parent)
        self.depths.append(0 if parent is None else self.depths[parent] + 1)
        self.features.append(features)
        return node


@lru_cache(maxsize=1 << 14)
def _tag(source: str) -> tuple[str, tuple[str, ...]]:
    """The name of a tag and its features: the name, and how all words in its class, id and role begin."""
    name = _NAME.match(source)[1].lower()
    values = " ".join("".join(found) for found in _ATTRIBUTE.findall(source))
    return name, (f"<{name}>", *sorted({word[:6] for word in re.findall("[a-z]+", values.lower())}))


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return ("text", "long text" if words > 20 else "short text" if words < 4 else "medium text",
            "linked text" if 2 * linked > len(text) else "plain text")


@lru_cache(maxsize=1 << 14)
def _merged(features: tuple[str, ...], others: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(sorted({*features, *others}))


def add_page(forest: Forest, page: str) -> None:
    """Add the tree of a page. White space in a text becomes one space; what has no ink is left out."""
    nodes: list[tuple[int, tuple[str, ...], str]] = [(-1, (), "")]  # parent, features, text
    open_names, open_nodes, counts = ["#"], [0], {"#": 1}
    pieces, linked, in_link, at = [], 0, False, 0

    def end_text() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            nodes.append((open_nodes[-1], _text_features(text.removeprefix(MARK), linked), text))
        pieces.clear()
        linked = 0

    def close(name: str) -> None:
        while True:
            closed = open_names.pop()
            open_nodes.pop()
            counts[closed] -= 1
            if closed == name:
                return

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            piece = html.unescape(page[at:found.start()])
            pieces.append(piece)
            linked += len(piece) * in_link
        at, source = found.end(), found[0]
        if found[1] or source[1] in "!?":
            continue
        name, features = _tag(source)
        if name in INLINE:
            if name == "a":
                in_link = source[1] != "/"
            elif name == "br":
                pieces.append(" ")
            continue
        end_text()
        if source[1] == "/":
            if counts.get(name):
                close(name)
            continue
        if open_names[-1] == "p":
            close("p")
        ended, limits = ENDS.get(name, ((), ()))
        if any(counts.get(x) for x in ended):
            last = next((x for x in reversed(open_names) if x in ended or x in limits), None)
            if last in ended:
                close(last)
        nodes.append((open_nodes[-1], features, ""))
        if name not in VOID:
            open_names.append(name)
            open_nodes.append(len(nodes) - 1)
            counts[name] = counts.get(name, 0) + 1
    pieces.append(html.unescape(page[at:]))
    end_text()

    inked = [0] * len(nodes)  # children with text
    for node in range(len(nodes) - 1, 0, -1):
        inked[nodes[node][0]] += bool(nodes[node][2] or inked[node])
    # Where each node went: its number in the forest, or that of the next one above and the features to hand down.
    places: list[tuple[int | None, tuple[str, ...]]] = []
    for (parent, features, text), children in zip(nodes, inked):
        above, handed = places[parent] if parent >= 0 else (None, ())
        if text or children > 1:
            places.append((forest.add(above, _merged(handed, features)), ()))
            if text:
                forest.texts.append((places[-1][0], text))
        else:
            places.append((above, _merged(handed, features)))


def marginals(parents: np.ndarray, levels: list[np.ndarray], scores: np.ndarray,
              pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of every node to hold article text, and the expected number of each pair of parent and child states.

    ``scores`` favour that state of each node; ``pair[a, b]`` belongs to a parent in state a and its child in state b.
    """
    below = np.stack([np.zeros(len(scores)), scores], axis=1)  # evidence of a node and all under it
    upward = np.zeros_like(below)
    for nodes in levels[:0:-1]:
        upward[nodes] = np.logaddexp(pair[:, 0] + below[nodes, :1], pair[:, 1] + below[nodes, 1:])
        np.add.at(below, parents[nodes], upward[nodes])
    belief, pairs = below.copy(), np.zeros((2, 2))
    for nodes in levels[1:]:
        others = belief[parents[nodes]] - upward[nodes]  # all evidence outside the child's tree
        joint = others[:, :, None] + pair + below[nodes][:, None, :]
        belief[nodes] = np.logaddexp(joint[:, 0], joint[:, 1])
        chances = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        pairs += (chances / chances.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), pairs


@dataclass(frozen=True)
class PageModel:
    weights: dict[str, float]
    pair: np.ndarray

    def article_texts(self, pages: list[str]) -> list[str]:
        """The texts of each page that more likely than not belong to the article, one in a line."""
        forest, ends = Forest(), []
        for page in pages:
            add_page(forest, page)
            ends.append(len(forest.texts))
        score = lru_cache(maxsize=None)(lambda features: sum(self.weights.get(name, 0.0) for name in features))
        scores = np.array([score(features) for features in forest.features], float)
        chances, _ = marginals(np.array(forest.parents), forest.levels(), scores, self.pair)
        return ["\n".join(text for node, text in forest.texts[start:end] if chances[node] > 0.5)
                for start, end in zip([0, *ends], ends)]


def fit_page_model(pages: list[str], steps: int = 200, rate: float = 0.3, decay: float = 0.002) -> PageModel:
    """Fit the weights to pages whose article texts begin with ``MARK``, by the likelihood of all their nodes."""
    forest = Forest()
    for page in pages:
        add_page(forest, page)
    holds = np.zeros(len(forest.parents))
    for node, text in forest.texts:
        while text.startswith(MARK) and not holds[node]:
            holds[node] = 1
            node = forest.parents[node]
    parents, levels, seen = np.array(forest.parents), forest.levels(), np.zeros((2, 2))
    children = np.concatenate(levels[1:])
    np.add.at(seen, (holds[parents[children]].astype(int), holds[children].astype(int)), 1)

    names = sorted({name for features in forest.features for name in features})
    number = {name: i for i, name in enumerate(names)}
    node = np.repeat(np.arange(len(holds)), [len(x) for x in forest.features])
    name = np.array([number[x] for features in forest.features for x in features])
    weights, pair = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.full(len(names), 1e-9), np.full((2, 2), 1e-9)]
    for _ in range(steps):
        chances, pairs = marginals(parents, levels, np.bincount(node, weights[name], len(holds)), pair)
        slopes = [np.bincount(name, (holds - chances)[node], len(names)) - decay * len(pages) * weights,
                  seen - pairs - decay * len(pages) * pair]
        for values, slope, total in zip((weights, pair), slopes, speed):
            total += slope * slope
            values += rate * slope / np.sqrt(total)
    return PageModel(dict(zip(names, weights.tolist())), pair)


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return fit_page_model(labelled_pages(count=400, seed=1))


def extract_article_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Add ``text``, the article of every page of (html, ...), one text block in a line.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out, character references are decoded, and white space inside a block
    becomes one space. A null, empty or textless page gives an empty text, and
    a broken one what can be read of it. A column named text is replaced, all
    others stay as they are; repeated rows give equal texts, and an empty table
    no rows.
    """
    model = model or default_model()
    pages = pages.drop("text").withColumn("html", F.col("html").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = model.article_texts([page or "" for page in part.column("html").to_pylist()])
            yield with_columns(part, text=pa.array(texts, pa.string()))

    return pages.mapInArrow(run, pages.withColumn("text", F.lit("")).schema)
