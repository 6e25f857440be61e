from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids int, key string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs. They have two columns more than
    usual, with names that operators use themselves."""

    def make(rows):
        full = [(i, t, "en", None, None if t is None else len(t), 7, "x") for i, t in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """Texts of random made-up words, a few of them very frequent."""
    draw = random.Random(3)
    rare = ["".join(draw.choice("bdfglmnprstaeiou") for _ in range(draw.randint(4, 9))) for _ in range(4000)]

    def write(words, seed):
        draw = random.Random(seed)
        return " ".join(draw.choice(["the", "of", "and"]) if draw.random() < 0.3 else draw.choice(rare) for _ in range(words))

    return write


@pytest.fixture(scope="session")
def odd_rows(prose):
    """Null, empty and blank texts, repeated rows, no doc_id, a very long text."""
    return [(1, None), (2, ""), (3, " \t\n "), (4, "one"), (4, "one"), (5, "One"), (None, "lost"), (6, prose(60_000, 1)),
            (7, "é ß 中文 😀 x"), (8, None)]
