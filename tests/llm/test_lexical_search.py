"""Ranked search against scoring every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from riskloom.llm.lexical_search import SearchSettings, rank_documents

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def score_all_pairs(docs, items, best):
    docs = [(doc, Counter(terms(text))) for doc, text in docs]
    with_terms = [(doc, counts) for doc, counts in docs if counts]
    total = sum(sum(counts.values()) for _, counts in with_terms)
    holders = Counter(term for _, counts in with_terms for term in counts)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in with_terms:
            slope = 75 + 25 * sum(counts.values()) * len(with_terms) // total
            score = sum(math.floor(1000 * math.log((2 * len(with_terms) + 2) / (2 * holders[term] + 1)))
                        * (10**9 * counts[term] // (1000 * counts[term] + 12 * slope)) for term in terms(text) if term in counts)
            if score:
                scores.append((-score, doc))
        found += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best])]
    return sorted(found)


@pytest.mark.parametrize("settings", [SearchSettings(), SearchSettings(best=3, block_items=7, leaf_items=2, leaf_documents=4,
                                                                       branches=2, cells=500)])
def test_equals_scoring_every_pair(spark, settings):
    chance = random.Random(11)
    words = ["Tea", "tea", "é", "Élan", "漢字", "a1", *(f"w{i}" for i in range(60))]

    def text(longest):
        return chance.choice([" ", ", ", "_", "\n"]).join(chance.choices(words, range(len(words), 0, -1), k=chance.randint(0, longest)))

    docs = [(i, text(120)) for i in range(400)] + [(400 + i, "tea tea w59") for i in range(30)] + [(500, None), (501, "")]
    items = [(i, text(12)) for i in range(30)] + [(30, "tea"), (31, None), (32, "unheard")]
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                         spark.createDataFrame(items, "item_id long, text string"), settings)
    assert sorted(map(tuple, got.collect())) == score_all_pairs(docs, items, settings.best)


def test_odd_rows(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "alpha", "x"), (1, "alpha", "y"), (None, "beta", "z")], "item_id long, text string, score string")
    rows = rank_documents(odd_documents, items).collect()
    assert rows and {row.item_id for row in rows} == {1}
    assert [row.rank for row in sorted(rows)] == list(range(1, len(rows) + 1))
    assert rank_documents(no_documents, items).collect() == []
    assert rank_documents(odd_documents, items.limit(0)).collect() == []
