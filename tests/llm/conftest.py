"""Small documents made up for these tests, and the operators' session."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "zo") for b in ("n", "ra", "sti", "ve", "x", "dum", "pel")]


@pytest.fixture(scope="session")
def prose():
    """``prose(seed, n)``: n made-up words, the same for the same seed."""

    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """``documents(rows)``: a table of ``doc_id, text`` with more columns, some named awkwardly."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "x", 1, None) for i, t in rows],
            "doc_id long, text string, text_key string, component_id int, node string",
        )

    return make
