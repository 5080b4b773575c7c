"""Small documents that the tests of the training-data operators share."""

from __future__ import annotations

import random

import pytest

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, body string, row int"


@pytest.fixture(scope="session")
def words() -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(300)]


@pytest.fixture(scope="session")
def texts(words) -> list[str | None]:
    """Made-up texts: ordinary, null, empty, blank, repeated, nearly repeated, long, with odd characters."""
    rng = random.Random(6)
    plain = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    long = " ".join(rng.choices(words, k=20_000))
    near = plain[0] + " tail"
    return [*plain, None, "", " \n\t ", None, plain[0], plain[0], near, plain[1].upper(), long, long + "x", "é ß 日本語 a b", "x" * 5000, "\x1c\x85 one"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with a null source, and columns whose names the operators use themselves."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", len(t or ""), 1, "b", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_COLUMNS).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_COLUMNS)
