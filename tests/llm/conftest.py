"""Small document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, with extra columns whose names clash with results."""

    def make(texts: list[str | None]):
        rows = [(i, t, "mine", "other") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, Score string, N_words string")

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences over a small vocabulary, the same on every run."""
    draw = random.Random(5)
    words = [a + b for a in "ba ke li mo nu ra se ti vo zu".split() for b in ("", "n", "rel", "sta", "mi")]

    def sentence(n: int) -> str:
        return " ".join(draw.choice(words) for _ in range(n)).capitalize() + "."

    return sentence
