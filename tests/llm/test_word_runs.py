"""Periodic runs of words against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from riskloom.llm.queries import word_run_digests
from riskloom.llm.word_runs import find_word_runs, word_runs


def every_run(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, matches in enumerate(same):
            if not matches:
                length = i - start + period
                part = words[start:start + length]
                smallest = all(part[:-p] != part[p:] for p in range(1, period))
                if length >= max(6, 4 * period) and smallest:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_equals_trying_every_period():
    chance = random.Random(5)
    for _ in range(300):
        rows = []
        for _ in range(chance.randint(1, 4)):
            row = []
            for _ in range(chance.randint(0, 6)):
                row += [chance.randint(0, 2) for _ in range(chance.randint(1, 9))] * chance.randint(1, 6)
            rows.append(row)
        first = np.append(0, np.cumsum([len(row) for row in rows]))
        words = np.array([word for row in rows for word in row], np.int32)
        assert word_runs(words, first) == [(start + int(at), length, period) for row, at in zip(rows, first)
                                           for start, length, period in every_run(row)]


def test_a_long_repetitive_text_takes_few_comparisons():
    words = np.tile(np.arange(1000, dtype=np.int32), 500)
    assert word_runs(words, np.array([0, len(words)])) == [(0, len(words), 1000)]


def test_words_after_the_first_period_go(spark):
    docs = spark.createDataFrame([(1, "so\tna na na  na na na na\nhey"), (2, "na na na na na")], "doc_id long, text string")
    first, second = find_word_runs(docs).orderBy("doc_id").collect()
    assert first.collapsed == "so na hey"
    assert [tuple(run) for run in first.runs] == [(1, 7, 1)]
    assert (second.collapsed, second.runs) == ("na na na na na", [])


def test_digests_and_the_strongest_run(spark):
    """Both runs repeat four times; the first one counts."""
    text = "a b " * 4 + "x y z " * 4 + "end"
    row = word_run_digests(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 8, 2, 4000)
    assert row.runs_sha256 == hashlib.sha256(b"0,8,2\n8,12,3\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"a b x y z end").hexdigest()


def test_odd_rows(spark, odd_documents, no_documents):
    rows = word_run_digests(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    empty = hashlib.sha256(b"").hexdigest()
    nothing = {row.doc_id: row for row in rows}[0]
    assert (nothing.n_runs, nothing.start, nothing.exponent_milli) == (0, None, None)
    assert (nothing.runs_sha256, nothing.collapsed_sha256) == (empty, empty)
    assert word_run_digests(no_documents).collect() == []
