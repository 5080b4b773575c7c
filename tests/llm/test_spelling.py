"""Spelling variants against a comparison of every word with every other one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyspark.llm import spelling

RESULT = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate({c: c + 32 for c in range(65, 91)})) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def misspelt_texts() -> list[str | None]:
    """Made-up words, common and rare, with letters added, left out and replaced."""
    rng = random.Random(4)
    letters = "abcdeéßÿÀ÷"
    words = ["".join(rng.choices(letters, k=rng.randint(6, 9))) for _ in range(120)]
    bag = []
    for i, word in enumerate(words):
        bag += [word] * (1 + 300 // (1 + i))
        for _ in range(12):
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            bag += [word[:at] + rng.choice(letters) * (kind > 0) + word[at + (kind != 1) :]] * rng.randint(1, 3)
    bag += ["aaaaaaa"] * 200 + ["aaaaaaaa"] * 20 + ["aaaaaaaaa"] * 2 + ["B" * 3000, "b" * 3000, "b" * 3001, "b" * 3001]  # chains and very long words
    rng.shuffle(bag)
    return [None, "", "12 34", *(rng.choice([" ", "-", "1"]).join(bag[i : i + 40]) for i in range(0, len(bag), 40))]


@pytest.mark.parametrize("block", [50_000, 7])
def test_variants_equal_comparison_of_all_words(spark, misspelt_texts, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(misspelt_texts)], "doc_id long, text string, word string, n int")
    found = spelling.spelling_variants(docs)
    assert found.columns == RESULT
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_variants(misspelt_texts)
    chain = {r[0]: r for r in rows}["a" * 9]
    assert chain[1:3] == ("a" * 8, "a" * 7)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "short words")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
