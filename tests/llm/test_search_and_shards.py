"""Exact nearest vectors and byte-bounded shards against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm import sharding, topk


def brute(rows: list[tuple], queries: list[int], k: int) -> set[tuple]:
    ok = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q in queries:
        if q in ok:
            scores = sorted((-sum(a * b for a, b in zip(ok[q], v, strict=True)), i) for i, v in ok.items() if i != q and len(v) == len(ok[q]))
            found |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_top_k_matches_brute_force(spark):
    rng = random.Random(8)
    same = [rng.gauss(0, 0.3) for _ in range(16)]
    rows = [(i, same if i % 3 == 0 else [rng.gauss(0, 0.3) for _ in range(16)]) for i in range(1500)]
    rows += [(2000, None), (2020, [None] * 16), (2040, [float("nan")] * 16), (2060, [float("inf")] + [0.0] * 15), (2080, [0.1, 0.2]), (2081, [0.5, 0.2]), (2100, []), (None, same)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int").repartition(4)
    got = topk.top_k(df, df.filter(F.col("vec_id") % 20 == 0), 20)
    assert {tuple(r) for r in got.collect()} == brute(rows, [i for i, _ in rows if i is not None and i % 20 == 0], 20)


def test_top_k_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 10)
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 100)
    rng = random.Random(9)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(700)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = topk.top_k(df, df.filter(F.col("vec_id") % 20 == 0), 5)
    assert {tuple(r) for r in got.collect()} == brute(rows, range(0, 700, 20), 5)
    assert topk.top_k(df.limit(0), df.limit(0), 5).count() == 0


def test_bounds_are_never_below_the_product():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(50, 37)), rng.normal(size=(60, 37))
    before = np.full((50, 60), np.inf)
    for segments in (1, 4, 16):
        bound = topk.segment_sketch(a, segments) @ topk.segment_sketch(b, segments).T
        assert (bound >= a @ b.T - 1e-9).all()
        assert bound.mean() < before.mean()
        before = bound


def test_shards_fit_and_split_only_when_needed(docs, texts):
    rows = sharding.assign_shards(docs, limit=3000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.bytes == len((texts[r.doc_id] or "").encode()) for r in rows)
    found: dict[str, list] = {}
    for r in rows:
        found.setdefault(r.shard, []).append(r)
    for name, members in found.items():
        size = sum(r.bytes for r in members)
        assert {(r.shard_bytes, r.shard_rows) for r in members} == {(size, len(members))}
        assert size <= 3000 or len(members) == 1
        if name:
            assert sum(r.bytes for r in rows if r.shard.startswith(name[:-1])) > 3000
        assert not any(other != name and other.startswith(name) for other in found)


def test_shards_of_repeated_ids_and_no_rows(spark, no_docs):
    df = spark.createDataFrame([(None, "abc"), (None, "abc"), (5, "abcdef"), (5, "a"), (6, None)], "doc_id long, text string")
    rows = sharding.assign_shards(df, limit=4).collect()
    assert len(rows) == 5
    held = {r.shard: (r.shard_bytes, r.shard_rows) for r in rows}
    assert all(size <= 4 or n == 1 for size, n in held.values())
    assert len({r.shard for r in sharding.assign_shards(df, limit=7).collect() if r.doc_id == 5}) == 1
    assert sharding.assign_shards(no_docs).count() == 0
    assert [r.shard for r in sharding.assign_shards(df).collect()] == [""] * 5


def test_finer_bounds_are_computed_for_fewer_rows():
    """Vectors in far-apart groups: rows of other groups drop out at the coarser resolutions."""
    rng = np.random.default_rng(3)
    centres = np.repeat(np.eye(4) * 400, 8, axis=1)
    rows = np.concatenate([np.round(c + rng.normal(0, 9, (200, 32))) for c in centres])
    queries, least = rows[:20], np.partition(rows[:20] @ rows.T, -10, axis=1)[:, -10]
    sketches = [topk.segment_sketch(rows, n).T for n in topk.SEGMENTS]
    left = list(topk.in_play(queries, least - 0.5, sketches, np.ones((20, len(rows)), bool)))
    sizes = [len(some) for some, _ in left]
    assert sizes == sorted(sizes, reverse=True) and sizes[0] == 800 and sizes[2] <= 200
    some, alive = left[-1]
    useful = queries @ rows.T >= least[:, None]
    assert alive[:, np.isin(some, np.flatnonzero(useful.any(0)))].sum() >= useful.sum()
