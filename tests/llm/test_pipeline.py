"""The whole pipeline on stored documents."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import mixing, queries, simhash


def test_stages_keep_the_columns_and_only_remove_or_cut(spark, tiny_dir):
    first = docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny_dir)
        assert kept.dtypes == first.dtypes
        kept = kept.persist()
        assert 0 < kept.select("doc_id").distinct().count() <= docs.count()
        docs = kept
    assert docs.join(first, "doc_id", "left_anti").count() == 0


def test_run(spark, tiny_dir):
    found = corpus_pipeline.run(spark, tiny_dir)
    assert found.columns == ["doc_id", "tokens", "text"]
    assert found.filter(F.size("tokens") > 0).count() > 50


def test_stages_drop_the_right_documents(spark, tiny_dir):
    """Each stage against a plain reading of what it should keep."""
    quality, exact, near, mix, tokens = (stage for _, stage in corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}

    good = quality(spark, docs, tiny_dir).persist()
    assert ids(good) == {r.doc_id for r in queries.quality_scores(spark, tiny_dir).collect() if r.predicted == 1}

    distinct = exact(spark, good, tiny_dir).persist()
    last = {}
    for r in sorted(good.collect()):
        last[r.text or ""] = r.doc_id
    assert ids(distinct) == set(last.values())

    kept = near(spark, distinct, tiny_dir).persist()
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(distinct).collect()}
    assert ids(kept) <= ids(distinct)
    assert Counter(groups[i] for i in ids(kept)) == dict.fromkeys(groups.values(), 1)

    mixed = mix(spark, kept, tiny_dir).persist()
    words = {r.doc_id: (r.text or "").split() for r in kept.collect()}
    taken = Counter()
    for r in mixed.collect():
        taken[r.doc_id] += len((r.text or "").encode().split())
        assert set((r.text or "").split()) <= set(words[r.doc_id])
    assert taken == {r.doc_id: r.taken for r in mixing.mix(kept).collect() if r.taken}

    decoded = tokens(spark, mixed, tiny_dir)
    assert Counter((r.doc_id, r.text) for r in decoded.collect()) == Counter((r.doc_id, r.text or "") for r in mixed.collect())
