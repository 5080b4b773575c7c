"""The mix meets its targets, evenly and repeatably."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import mixing


def test_targets_share_what_full_sources_leave():
    got = mixing.target_words({"b": 100, "a": 10, None: 1000, "c": 90})
    # Weights: a 3, b 1, c 2, null 3; 1800 words. a, c and b fill up at twice their sizes.
    assert got == {"a": 20, "c": 180, "b": pytest.approx(200), None: pytest.approx(1400)}
    assert mixing.target_words({}) == {}
    assert mixing.target_words({"a": 0, "b": 4}) == {"a": 0, "b": pytest.approx(6)}


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutations(size):
    there = mixing.permuted(np.arange(size), size, 3)
    assert sorted(there.tolist()) == list(range(size))
    assert (mixing.permuted(there, size, 3, back=True) == np.arange(size)).all()


def test_mix(docs, texts):
    run = lambda: sorted(tuple(r) for r in mixing.mix(docs, block_words=64).collect())
    rows = run()
    assert rows == run()
    sources = {}
    for i, size, source_size, target, taken, ranges in rows:
        assert size == len((texts[i] or "").encode().split())
        assert taken <= 2 * size
        assert taken == sum(b - a for _, _, a, b in ranges)
        sources.setdefault(None if i % 7 == 0 else i % 4, []).append((size, source_size, target, taken))
    targets = mixing.target_words({None if k is None else f"s{k}": sum(r[0] for r in v) for k, v in sources.items()})
    for k, v in sources.items():
        assert {r[1] for r in v} == {sum(r[0] for r in v)}
        assert [r[2] for r in v] == pytest.approx([targets[None if k is None else f"s{k}"]] * len(v))
        assert sum(r[3] for r in v) == round(v[0][2])


def test_slots_of_a_shard_follow_the_targets(spark):
    sources = [mixing.plan_source("a", 64_000, 96_000, 0, 64), mixing.plan_source("b", 64_000, 32_000, 1, 64)]
    rows = mixing.slots(spark, sources, 400).groupBy("shard").pivot("number").count().collect()
    assert len(rows) == 5
    assert all(240 < r["0"] < 360 for r in rows)


def test_mixed_documents(docs, texts):
    rows = mixing.mixed_documents(docs, block_words=64).collect()
    assert rows[0].__fields__ == docs.columns
    taken = {r.doc_id: r.taken for r in mixing.mix(docs, block_words=64).collect()}
    got = dict.fromkeys(taken, 0)
    for r in rows:
        got[r.doc_id] += len(r.text.encode().split())
    assert got == taken


def test_blocks_of_the_output_shards(docs, texts):
    """The texts of a slot are one block of a source, in order, and each shard lies in one partition."""
    found = mixing.mixed_documents(docs, place_col="place", block_words=64)
    assert found.columns == [*docs.columns, "place"]
    rows = found.withColumn("partition", F.spark_partition_id()).collect()
    blocks, homes = {}, {}
    for r in rows:
        p = r.place
        assert r.text.encode().split() == texts[r.doc_id].encode().split()[p.first : p.end]
        blocks.setdefault((p.shard, p.slot), []).append(r)
        homes.setdefault(p.shard, set()).add(r.partition)
    assert all(len(h) == 1 for h in homes.values())
    assert [p for p in blocks] == sorted(blocks, key=lambda p: (min(homes[p[0]]), p))
    sizes = Counter()
    for members in blocks.values():
        assert len({r.source for r in members}) == 1
        sizes[sum(r.place.end - r.place.first for r in members)] += 1
    # All blocks are full but the last one of each source and the one that its last slot takes.
    assert max(sizes) == 64 and len(sizes) <= 11 and sizes[64] > 0.9 * len(blocks)


def test_mixed_documents_with_repeated_ids(spark):
    """Each row's own text is taken, at most twice."""
    rows = [(1, f"a{i} b{i} c{i}", "s") for i in range(20)] + [(None, f"n{i}", "s") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = Counter((r.doc_id, r.text) for r in mixing.mixed_documents(df).collect())
    assert sum(len(text.split()) * n for (_, text), n in got.items()) == round(1.5 * 65)
    whole = {(i, t) for i, t, _ in rows}
    assert all(n <= 2 and any(i == j and text in t for j, t in whole) for (i, text), n in got.items())


def test_no_rows(no_docs):
    assert mixing.mix(no_docs).count() == 0
    assert mixing.mixed_documents(no_docs).count() == 0
