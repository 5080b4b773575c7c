"""The classifier learns, and handles odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyspark.llm import quality


def test_held_out_accuracy(spark, words):
    rng = random.Random(2)

    def text(good: int) -> str:
        found = rng.choices(words, k=rng.randint(20, 80))
        return " ".join(found if good else [w + rng.choice(["%%", "##", "!!"]) for w in found])

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(df.filter("doc_id < 400"), "doc_id", "text", "quality")
    got = quality.score_quality(df.filter("doc_id >= 400"), model).join(df, "doc_id")
    assert got.filter((F.col("score") >= 0.3) == (F.col("quality") == 1)).count() >= 195


def test_odd_rows(docs, no_docs, texts):
    labelled = docs.withColumn("quality", F.when(F.col("doc_id") % 3 == 0, None).otherwise(F.col("doc_id") % 2))
    model = quality.fit(labelled, "doc_id", "text", "quality")
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == len(texts)
    assert all(0 <= r.score <= 1 for r in rows)
    assert quality.keep_good(docs, model, 0.0).count() == len(texts)
    assert quality.keep_good(docs, model).columns == docs.columns
    assert quality.score_quality(no_docs, model).count() == 0


def test_nothing_to_learn(docs, no_docs):
    empty = quality.fit(no_docs.withColumn("quality", F.lit(1)), "doc_id", "text", "quality")
    assert {r.score for r in quality.score_quality(docs, empty).collect()} == {0.5}
    good = quality.fit(docs.withColumn("quality", F.lit(1)), "doc_id", "text", "quality")
    assert min(r.score for r in quality.score_quality(docs, good).collect()) > 0.99
