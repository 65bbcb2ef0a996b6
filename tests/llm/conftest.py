"""Helpers for tests on small documents."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts, or from (text, lang, source) rows; ids count from 0."""

    def make(rows, first=0):
        rows = [r if isinstance(r, tuple) else (r, "en", "a") for r in rows]
        data = [(first + i, t, lang, source, None if t is None else len(t)) for i, (t, lang, source) in enumerate(rows)]
        return spark.createDataFrame(data, DOCUMENTS)

    return make


@pytest.fixture
def prose():
    """Makes reproducible made-up text of n words."""

    def make(n, seed=0):
        rnd = random.Random(seed)
        return " ".join("".join(rnd.choice("aeiourstlnmk") for _ in range(rnd.randint(2, 9))) for _ in range(n))

    return make
