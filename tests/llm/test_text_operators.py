"""Operators on single documents, against direct computations on made-up rows."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from riskloom.llm.byte_tokens import ChunkSettings, _encoding, cut_text, decode, encode
from riskloom.llm.language import NetworkSettings, fit_network, predict_languages, train_network
from riskloom.llm.packing import PackingSettings, WordTokenizer, fit_windows, pack_documents
from riskloom.llm.quality import judge_quality
from riskloom.llm.secret_scan import find_secrets, scan_texts
from riskloom.llm.text_arrays import flat

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_counts_equal_a_direct_count(odd_documents, no_documents):
    assert judge_quality(no_documents).count() == 0
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    results = judge_quality(odd_documents).collect()
    assert len(results) == 13
    for r in results:
        words = WORD.findall(texts[r.doc_id])
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_repetitive_and_random_texts_fail_the_compression_bands(spark):
    rng = random.Random(5)
    noise = " ".join("".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(9)) for _ in range(600))
    same = " ".join("ab" * rng.randint(1, 40) for _ in range(900))
    rows = spark.createDataFrame([(1, noise), (2, same)], "doc_id long, text string")
    assert {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(rows).collect()} == {1: (False, False), 2: (False, False)}


def test_junk_at_the_end_of_a_text_fails_the_chunk_limits(spark):
    """The prose and the encoded halves are made up for the test."""
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(1500)]
    prose = " ".join(words[int(1500 * rng.random() ** 3)] for _ in range(4000))
    rows = []
    for size in (7500, 12_000):
        junk = base64.b64encode(rng.randbytes(size)).decode()
        lines = "\n".join(junk[i:i + 76] for i in range(0, size // 2, 77))[:size // 2]
        rows += [(size, prose[:size]), (size + 1, prose[:size - len(lines)] + lines)]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {i: i % 2 == 0 for i, _ in rows}


def test_secret_spans_equal_leftmost_regex_matches():
    """The keys and values are made up for the test."""
    rules = [re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
             re.compile(rb"AKIA([A-Z0-9]+)"), re.compile(rb"([0-9a-f]+)")]
    parts = ["password", "Token", "api_key", "=", ":", '"', " ", "AKIA", "AKIA12345ABCDE0XYZ", "deadbeef01",
             "0123456789abcdef", "abcdefghijkl", "\n", ",", "é", "-"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(4000)] + [None, "", "f" * 50_000]
    found = [x for x in scan_texts(*flat(pa.array(texts))) if x[2] < 3]
    wanted = [(row, m.start(), k, m.end()) for row, text in enumerate(texts) for k, rule in enumerate(rules)
              for m in rule.finditer((text or "").encode()) if len(m[1]) >= (12, 14, 16)[k]]
    assert found == sorted(wanted)


def test_secrets_are_redacted_and_other_columns_stay(spark, odd_documents):
    row = spark.createDataFrame([(1, "é token=abcdef0123456789abcdef, 0123456789abcdef.", 7)], "doc_id long, text string, k int")
    assert find_secrets(row, mark="[secret]").select("text", "k").first() == ("é [secret], [secret].", 7)
    kept = find_secrets(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == 13


@pytest.mark.parametrize("settings", [ChunkSettings(), ChunkSettings(size=40, overlap=12)])
def test_pieces_encode_like_the_whole_text(settings):
    rng = random.Random(2)
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoding = _encoding(file.read(), settings.pattern)
    assert isinstance(encoding, tiktoken.Encoding)
    for _ in range(300):
        text = "".join(rng.choices(["it's", "'ll", " ", "  ", "\n", " ", "a", "word", "42", "!?", "é", "漢", "'"], k=120))
        pieces = cut_text(text, settings)
        assert "".join(pieces) == text
        assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_byte_tokens_decode_to_the_text(odd_documents, no_documents):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    assert encode(no_documents, ranks).count() == 0
    texts = {r.doc_id: (r.text or "").encode() for r in odd_documents.collect()}
    decoded = decode(encode(odd_documents, ranks), ranks).collect()
    assert len(decoded) == 13 and all(bytes(r.bytes) == texts[r.doc_id] for r in decoded)


def test_packed_pieces_hold_every_token_once(odd_documents, no_documents):
    path = tokenizer_file("word_bpe_49k.json")
    assert pack_documents(no_documents, path).count() == 0
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    documents = odd_documents.dropDuplicates(["doc_id"]).coalesce(1)
    pieces = pack_documents(documents, path, PackingSettings(capacity=64, group=8)).toPandas()
    for row in documents.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64


def test_common_words_are_encoded_from_their_pieces():
    """Only words with rarer characters go through the whole tokenizer, and no ids differ."""
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        words = WordTokenizer(file.read(), 1 << 20)
    whole, encoded = words.tokenizer, []

    class Watched:
        model = whole.model

        def encode_batch_fast(self, texts, **settings):
            encoded.extend(texts)
            return whole.encode_batch_fast(texts, **settings)

    words.tokenizer = Watched()
    rng = random.Random(5)
    texts = ["".join(rng.choices("abstTrRevmlLdD'019.,!<|>& \nÀÉßéöÿ×", k=40)) for _ in range(2000)] + ["漢字 don't, É's"]
    for text, ids in zip(texts, words.encode([text.encode() for text in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert "漢字" in encoded and all("×" in word or "漢" in word for word in encoded)


def test_windows_are_near_equal():
    lengths = np.random.default_rng(0).lognormal(6.7, 1.2, 1000).astype(int) % 4096 + 1  # as documents' remainders are
    sums = np.bincount(fit_windows(lengths, 4096), lengths)
    assert sums.sum() == lengths.sum() and sums.max() <= 4096 and sums.mean() > 0.97 * 4096


def test_languages_of_texts_not_seen_in_training(spark, odd_documents, no_documents):
    """Two made-up languages that differ in their syllables."""
    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "pf", "ung"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(rng.randint(3, 200))), x)
            for i in range(200) for x in syllables]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = fit_network(docs.filter("doc_id < 100"), NetworkSettings(epochs=4))
    predicted = predict_languages(docs.filter("doc_id >= 100"), network).toPandas()
    assert (predicted.lang_pred == predicted.lang).mean() > 0.97 and predicted.score.between(0, 1).all()
    odd = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(odd_documents, network).collect()}
    assert all(odd[i] == ("und", 0.0) for i in (0, 1, 2, 4)) and odd[3][0] in syllables
    assert predict_languages(no_documents, network).count() == 0
    assert fit_network(no_documents) is None
    assert {r.lang_pred for r in predict_languages(odd_documents, None).collect()} == {"und"}
    assert train_network(["ka lo mi tu ka lo"], ["aa"]).languages == ["aa"]


def test_a_language_made_up_mostly_of_copies_is_learned(spark):
    """Two made-up languages; nearly all texts of one are copies."""
    rows = [(f"ka lo mi tu {i}", "aa") for i in range(50)] + [("sch ein pf ung", "bb")] * 3000 + [
        (f"ein pf ung {i}", "bb") for i in range(5)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert fit_network(docs, NetworkSettings(epochs=1, docs_per_language=10)).languages == ["aa", "bb"]


def test_missing_languages_are_filled_in(spark):
    """Two made-up languages."""
    rng = random.Random(8)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "pf", "ung"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(60)), x) for i in range(100) for x in syllables]
    docs = spark.createDataFrame([(2 * i + (x == "bb"), t, x if i < 90 else None, "s", len(t)) for i, t, x in rows]
                                 + [(500, "12 34", None, "s", 5)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.lang for r in keep_known_languages(spark, docs, "").collect()}
    assert found == {2 * i + (x == "bb"): x for i, _, x in rows}
