"""Documents built for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, secrets string, ids string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: null, empty and very long texts, copies, a repeated row, and columns with clashing names."""
    words = random.Random(3).choices(["alpha", "beta", "Gamma", "delta.", "été", "漢字", "x1", "—", "the"], k=40_000)
    texts = [None, "", "  \n\t ", "one", "12 34", " ".join(words), " ".join(words[:300]), " ".join(words[:300]),
             " ".join(words[:299]), "a" * 70_000, "   x  \n\n y's it'll", "\0 nul"]
    rows = [(i, t, "en" if i % 2 else None, None, None, "s", "t", "u") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
