"""Operators that compare documents, vectors or turns with one another, against brute force on made-up rows."""

from __future__ import annotations

import random

import numpy as np

from riskloom.llm.chat_format import format_chats, learned_text, read_chats
from riskloom.llm.line_chunks import remove_shared_passages
from riskloom.llm.near_duplicates import near_duplicate_groups
from riskloom.llm.toxicity import BlockMaxIndex, ToxicitySettings, score_toxicity
from riskloom.llm.vector_links import link_vectors


def components(ids: list[int], links: set[tuple[int, int]]) -> dict[int, int]:
    low = {i: i for i in ids}
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_near_duplicates_equal_brute_force(spark, odd_documents, no_documents):
    assert near_duplicate_groups(no_documents).count() == 0
    rng = random.Random(6)
    base = [f"w{rng.randrange(900)}" for _ in range(120)]
    rows = []
    for i in range(150):  # a large group with a chain of ever more edits
        words = list(base)
        for _ in range(rng.randrange(0, 9)):
            words[rng.randrange(120)] = f"n{rng.randrange(10**6)}"
        rows.append((i, (" ".join(words)).upper() if i % 7 == 0 else " ".join(words)))
    sets = {i: {tuple(t.lower().split()[k:k + 5]) for k in range(116)} for i, t in rows}
    links = {(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    wanted = components(list(sets), links)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == wanted
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)
    odd = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(odd_documents).collect()}
    assert odd[0] == (0, 0) and odd[2] == (0, 2) and odd[3] == (1, 3) and odd[7][1] == odd[8][1] == 6


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 24))
    vectors = np.array([centres[i % 6] * 3 + rng.normal(size=24) * 0.35 * (i % 5) for i in range(300)], np.float32)
    vectors[10:14] = vectors[10]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    links = {(a, b) for a in range(300) for b in range(a) if near[a, b] and a % 2 == b % 2}
    wanted = components(list(range(300)), links)
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, rows[1][1], None),
           (904, [None] + [1.0] * 23, 1), (905, [1.0, 2.0], 1), (906, [], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows + odd, schema)).collect()}
    assert {i: found[i].component_id for i in range(300)} == wanted
    assert {i: found[i].n_links for i in range(300)} == {i: sum(i in x for x in links) for i in range(300)}
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 907))
    assert link_vectors(spark.createDataFrame([], schema)).count() == 0


def test_shared_passages_stay_once(spark, odd_documents, no_documents):
    assert remove_shared_passages(no_documents).count() == 0
    assert remove_shared_passages(odd_documents).count() == 13
    rng = random.Random(9)

    def prose(sentences: int) -> str:
        return " ".join(" ".join(f"w{rng.randrange(10**7)}" for _ in range(8)) + "." for _ in range(sentences))

    passage = prose(20)
    rows = [(i, f"{prose(i % 5 + 3)}\n{passage}\n{prose(4)}" if i % 3 == 0 else prose(12)) for i in range(90)]
    found = {r.doc_id: r for r in remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        if i % 3 or i == 0:
            assert found[i].text == text and not found[i].removed
        else:
            (span,) = found[i].removed
            assert text[span.start:span.stop] in passage and span.stop - span.start > 0.6 * len(passage)
            assert found[i].copied_from[0] == 0  # a chunk at the passage's edge may have its first copy elsewhere


def test_short_shared_passages_go_to_their_last_line(spark):
    rng = random.Random(12)

    def prose(sentences: int) -> str:
        return " ".join(" ".join(f"w{rng.randrange(10**7)}" for _ in range(rng.randint(5, 17))) + "." for _ in range(sentences))

    passages = [prose(n) for n in (5, 6, 7, 8) * 10] + [" ".join(f"w{rng.randrange(10**7)}" for _ in range(60))]
    rows = [(2 * k + late, f"{prose(4)}\n{p}\n{prose(3)}") for k, p in enumerate(passages) for late in (0, 1)]
    rows.append((1000, f"{passages[0]}\n{prose(2)}\n{passages[0]}"))
    found = {r.doc_id: r for r in remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[:-1]:
        assert [text[x.start:x.stop] for x in found[i].removed] == [passages[i // 2]] * (i % 2)
        assert found[i].copied_from == [i - 1] * (i % 2)
        assert found[i].text == (text.replace(passages[i // 2], "") if i % 2 else text)
    assert [rows[-1][1][x.start:x.stop] for x in found[1000].removed] == [passages[0]] * 2


def test_repeated_passages_of_one_document_stay_once(spark):
    passage = "\n".join(" ".join(f"é{i}x{j}" for j in range(9)) for i in range(4))
    rows = [(1, f"{passage}\nsome other line\n{passage}\nend"), (None, f"{passage}\n\n{passage}")]
    found = {r.doc_id: r for r in remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == f"{passage}\nsome other line\n\nend" and found[1].copied_from == [1]
    assert found[None].text == rows[1][1] and not found[None].removed


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(3)
    vectors = np.where(rng.random((500, 40)) < 0.1, rng.random((500, 40)), 0)
    vectors[np.linalg.norm(vectors, axis=1) == 0, 0] = 1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    example, term = np.nonzero(vectors)
    index = BlockMaxIndex(example, term, vectors[example, term], 40, 16)
    for i, query in enumerate(vectors[:60]):
        terms, products = np.flatnonzero(query), vectors @ query
        for skip in (-1, i):
            found, values = index.nearest(terms, query[terms], 9, skip)
            allowed = np.sort(np.delete(products, i) if skip == i else products)[::-1][:9]
            assert np.allclose(values, allowed[allowed > 0]) and np.allclose(products[found], values)


def test_evidence_equals_comparing_all_documents(spark):
    """All terms of the examples count. The only insult is made up for the test and too rare to weigh more."""
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices([f"w{k}" for k in range(90)], range(90, 0, -1), k=30)) + " grumbler" * (i == 5)) for i in range(80)]
    marks = [(i, int(i % 9 == 5)) for i in range(60)]
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"),
                            spark.createDataFrame(marks, "doc_id long, toxic int"), ToxicitySettings(chance_z=99.0, block=8))
    terms = sorted({word for i, text in rows[:60] for word in text.split()})
    counts = np.array([[text.split().count(term) for term in terms] for _, text in rows])
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * (np.log(81 / (1 + (counts > 0).sum(axis=0))) + 1)
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    likeness = weights @ weights[:60].T
    likeness[np.arange(60), np.arange(60)] = -1
    for row in scored.collect():
        assert np.allclose([e.similarity for e in row.evidence], np.sort(likeness[row.doc_id])[::-1][:3])
        assert all(e.toxic == int(e.doc_id % 9 == 5) for e in row.evidence)


def test_toxic_documents_score_higher(spark, odd_documents, no_documents):
    """Insults and labels are made up for the test."""
    rng = random.Random(7)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("ster", "lind", "morp", "t")]
    rows, labels = [], []
    for i in range(400):
        text = rng.choices(words, k=60)
        if i % 4 == 0:
            text[rng.randrange(60)] = rng.choice(["Grumbler!", "snorkface,", "snorkfaces"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = score_toxicity(docs, marks.filter("doc_id < 300")).filter("doc_id >= 300").collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) and 0 <= r.score <= 1 for r in scored)
    assert score_toxicity(odd_documents, marks.filter("doc_id < 0")).filter("score = 0").count() == 13
    assert score_toxicity(no_documents, marks).count() == 0


def test_repeated_rows_cost_and_count_once(spark):
    """Hundreds of equal rows beside a near copy and a different text."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text)] * 400 + [(2, text + " more")] * 300 + [(3, "quite another text of its own")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).groupBy(
        "doc_id", "component_id").count().collect()
    assert {tuple(row) for row in found} == {(1, 1, 400), (2, 1, 300), (3, 3, 1)}


def test_chats_are_read_back(spark):
    """Made-up turns with control strings, null fields, ties and equal neighbours."""
    rows = [(1, 0, "system", "be <|im_end|> brief"), (1, 1, "user", "[INST] a \\ <\\|im_sep|>"), (1, 2, "user", None),
            (1, 3, "assistant", "</s> b"), (1, 4, "assistant", "c\n"), (2, 0, None, ""), (None, 1, "assistant", "<s>"),
            (3, None, "a<|im_sep|>", "x"), (3, None, "a<|im_sep|>", "x")]
    schema = "conv_id long, turn long, role string, text string"
    chats = format_chats(spark.createDataFrame(rows, schema))
    read = {r.conv_id: r for r in chats.select(
        "conv_id", "formatted", read_chats(chats.formatted).alias("turns"), learned_text(chats.segments).alias("learned")).collect()}
    assert [tuple(t) for t in read[1].turns] == [(r or "", t or "") for c, _, r, t in rows if c == 1]
    assert read[1].learned == "</s> bc\n" and read[None].learned == "<s>" and read[2].learned == ""
    assert [tuple(t) for t in read[3].turns] == [("a<|im_sep|>", "x")] * 2
    assert read[1].formatted.count("<|im_start|>") == 3
    assert format_chats(spark.createDataFrame([], schema)).count() == 0
