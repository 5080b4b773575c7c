"""The n-gram automaton against direct counts."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import language_model as lm
from tallyspark.plans.storage import shared_root


@pytest.mark.parametrize("share", [lm.ARC_SHARE, 400])
def test_base_scores_match_direct_counts(docs, texts, share):
    """Also with so few arcs that most words are joined."""
    rows = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") % 5 != 0, share=share).collect()}
    counts = Counter(t for i, x in enumerate(texts) if i % 5 for t in lm.tokens((x or "").encode()))
    n, v = sum(counts.values()), len(counts)
    for i, x in enumerate(texts):
        tokens = lm.tokens((x or "").encode())
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens))


@pytest.mark.parametrize("order", [2, 3])
def test_each_state_gives_a_distribution(spark, order):
    rng = random.Random(3)
    rows = [(" ".join(rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=30)),) for _ in range(50)]
    docs = spark.createDataFrame(rows, "text string").select(F.col("text").cast("binary").alias("body"), F.lit(True).alias("train"))
    counts = lm.word_counts(docs).cache()
    model, n, v = lm.build(counts, docs, order)
    unknown = math.log10(0.1 / (n + 0.1 * (v + 1)))
    assert len(model.fail) > (30 if order == 3 else 5)
    for state in range(len(model.fail)):
        total, at, cost = sum(10 ** model.log_prob(state, w) for w in model.words.values()), state, 0.0
        while at:
            cost, at = cost + model.penalty[at], model.fail[at]
        assert total + 10 ** (cost + unknown) == pytest.approx(1)


def direct_score(train: list[list[bytes]], text: list[bytes], order: int) -> float:
    """The model written out: each word after the longest context seen, all counts kept."""
    counts = Counter(tuple(t[i : i + k]) for t in train for k in range(1, order + 1) for i in range(len(t) - k + 1))
    follow: dict = {}
    for gram in counts:
        follow.setdefault(gram[:-1], []).append(gram[-1])
    n, v = sum(map(len, train)), len(follow.get((), []))

    def prob(context: tuple, word: bytes) -> float:
        if not context:
            return (counts[word,] + 0.1) / (n + 0.1 * (v + 1))
        after = follow.get(context)
        if not after:
            return prob(context[1:], word)
        whole = sum(counts[*context, w] for w in after)
        if counts[*context, word]:
            return (counts[*context, word] - 0.75) / whole
        return 0.75 * len(after) / whole / (1 - sum(prob(context[1:], w) for w in after)) * prob(context[1:], word)

    return sum(math.log10(prob(tuple(text[max(i - order + 1, 0) : i]), w)) for i, w in enumerate(text))


@pytest.mark.parametrize("order", [2, 3])
@pytest.mark.parametrize("share", [lm.ARC_SHARE, 100, 12])
def test_rare_ngrams_keep_their_counts(spark, order, share):
    """Also if only some, or hardly any, words and n-grams have arcs."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefghijkl", [30, 20, 9, 5, 3, 2, 1, 1, 1, 1, 1, 1], k=rng.randint(0, 12))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = [lm.tokens(t.encode()) for t in texts]
    for row in lm.score_texts(docs, F.col("doc_id") % 4 != 0, order=order, share=share).collect():
        assert row.score == pytest.approx(direct_score([t for i, t in enumerate(split) if i % 4], split[row.doc_id], order))


def test_context_helps_on_unseen_texts(spark):
    rng = random.Random(4)
    chain = {w: rng.sample("abcdefghijkl", 3) for w in "abcdefghijkl"}

    def text() -> str:
        out = ["a"]
        for _ in range(60):
            out.append(rng.choice(chain[out[-1]]))
        return " ".join(out)

    docs = spark.createDataFrame([(i, text()) for i in range(100)], "doc_id long, text string")
    rows = lm.score_texts(docs, F.col("doc_id") >= 20).filter("doc_id < 20").collect()
    assert all(r.score > r.base_score + 10 for r in rows)


def test_rows_that_share_an_id_are_scored_alone(spark):
    texts = ["a b a b c", "rare words", "a b", "a b a rare"]
    df = lambda ids: spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    score = lambda ids: sorted((r.n_tokens, r.n_known, r.base_score, r.score) for r in lm.score_texts(df(ids), F.lit(True), share=4).collect())
    assert np.array(score([1, 1, None, None])) == pytest.approx(np.array(score([1, 2, 3, 4])))


def test_no_rows_and_no_training(docs, no_docs):
    assert lm.score_texts(no_docs, F.lit(True)).count() == 0
    assert {r.n_known for r in lm.score_texts(docs, F.lit(False)).collect()} == {0}


def test_stored_tables_stay_small(spark):
    """Most word pairs occur once, and still take only a few bytes of the tables that a run stores."""
    rng = random.Random(9)
    texts = [(i, " ".join(f"word{int(rng.paretovariate(0.6)) % 20_000}" for _ in range(200))) for i in range(1000)]
    files = lambda: {p: p.stat().st_size for p in Path(shared_root(spark).removeprefix("file:")).glob("language_model/**/*.parquet")}
    before = files()
    assert lm.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 10 != 0, share=1000).count() == 1000
    assert 0 < sum(size for path, size in files().items() if path not in before) < 3 * 201_000
