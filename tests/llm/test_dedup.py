"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tallyspark.llm import exact_dedup, simhash
from tallyspark.llm.components import connected


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_match_brute_force(docs, texts, keep):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = {}
    for t, ids in groups.items():
        best = (min if keep == "smallest" else max)(ids)
        want |= {i: (best, len(ids), i == best, hashlib.sha256(t.encode()).hexdigest()) for i in ids}
    got = {r[0]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs, keep=keep).collect()}
    assert got == want


def test_a_text_held_by_most_rows_spans_partitions(spark):
    rows = [(i, "same" if i % 4 else f"own {i}") for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_dedup.exact_duplicates(df).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == 4000
    assert {(r.keep_id, r.group_size) for r in got if r.doc_id % 4} == {(1, 3000)}
    assert sum(r.kept for r in got) == 1001


def test_exact_null_and_repeated_ids(spark):
    df = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_dedup.exact_duplicates(df).collect())
    assert got == [("3", "3", 3, False), ("3", "3", 3, True), ("None", "3", 3, False), ("None", "None", 2, False), ("None", "None", 2, True)]


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0


def test_drops_keep_all_columns(docs, texts):
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len({t or "" for t in texts})
    near = simhash.drop_near_duplicates(docs)
    assert near.columns == docs.columns
    assert near.count() == len({r.component_id for r in simhash.near_duplicates(docs).collect()})


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_drops_tell_rows_with_one_id_apart(spark, keep):
    """One row of each text stays, whatever ids its rows share with other texts."""
    same, other, third = ("one two three four", "five six seven eight nine", "ten eleven twelve")
    rows = [(5, same), (5, same), (5, other), (7, same), (None, other), (None, third), (None, third), (1, same)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pick = min if keep == "smallest" else max
    exact = sorted(exact_dedup.drop_exact_duplicates(df, keep=keep).collect(), key=lambda r: r.text)
    assert exact == [(5, other), (pick(1, 7), same), (None, third)]
    near = sorted(simhash.drop_near_duplicates(df).collect(), key=lambda r: r.text)
    assert near == [(5, other), (1, same), (None, third)]


def plain_fingerprint(text: str | None, k: int = 3) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(fps: list[int], most: int) -> list[int]:
    root = list(range(len(fps)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= most:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(fps))]


def test_near_duplicates_match_brute_force(docs, texts):
    fps = [plain_fingerprint(t) for t in texts]
    want = {i: (f"{fp:016x}", root) for i, (fp, root) in enumerate(zip(fps, roots(fps, 2), strict=True))}
    assert {r[0]: (r[1], r[2]) for r in simhash.near_duplicates(docs).collect()} == want


def test_links_of_fingerprint_clouds_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fps = set()
    for _ in range(25):
        centre = rng.getrandbits(64)
        for _ in range(40):
            fp = centre
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                fp ^= 1 << bit
            fps.add(fp)
    fps = sorted(fps)
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    links = simhash.near_links(spark.createDataFrame([(f,) for f in signed], "fp long").repartition(4))
    smallest = connected(links, str(tmp_path)).collect()
    root = {f: f for f in signed} | {r[0]: r[1] for r in smallest}
    brute = roots(fps, 2)
    groups, want = defaultdict(set), defaultdict(set)
    for f, b in zip(signed, brute, strict=True):
        groups[root[f]].add(f)
        want[b].add(f)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_index_finds_all_pairs():
    rng = np.random.default_rng(3)
    near = rng.integers(0, 1 << 20, 3000, dtype=np.uint64)
    rank = near.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    near = near[np.argsort(rank)]
    query, other = simhash.GrayTree(near).within(near[:200], 2)
    want = np.argwhere(np.bitwise_count(near[:200, None] ^ near[None]) <= 2)
    assert set(zip(query.tolist(), other.tolist(), strict=True)) == set(map(tuple, want.tolist()))


def test_components_of_a_long_path(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901)], "a long, b long")
    got = {r.a: r.b for r in connected(links, str(tmp_path)).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {901: 900}
