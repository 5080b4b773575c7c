"""Vector codes against plain clustering that compares every part with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tallyspark.llm import vector_codes
from tallyspark.llm.queries import vector_code_digests

COLUMNS = "vec_id long, embedding array<float>, label int, code string, x int"


def plain_codes(rows, entries=256, rounds=4):
    """Codes, errors and codebooks, worked out one part at a time."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(4)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for step in range(rounds + 1):
        codes = {i: [min(range(len(b)), key=lambda e: apart(cut(v, p), b[e])) for p, b in enumerate(books)] for i, v in kept}
        if step == rounds:
            break
        for p, book in enumerate(books):
            for e in range(len(book)):
                mine = [cut(v, p) for i, v in kept if codes[i][p] == e]
                if mine:
                    book[e] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
    errors = {i: sum(apart(cut(v, p), books[p][codes[i][p]]) for p in range(4)) for i, v in kept}
    return codes, errors, books


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    centres = [[rng.uniform(-0.5, 0.5) for _ in range(8)] for _ in range(12)]
    made = []
    for i in range(420):
        v = [float(np.float32(x + rng.gauss(0, 0.05))) for x in rng.choice(centres)]
        made.append((i * 3, v, rng.choice([None, 1, 2]), "c", 1))
    made[5] = (15, made[4][1], 1, "c", 1)  # equal vectors: the first entry wins
    return [*made, (2000, None, 1, "c", 1), (2001, [0.1] * 7 + [None], None, "c", 1), (2002, [0.1] * 7 + [float("nan")], 1, "c", 1), (2003, [float("inf")] * 8, 1, "c", 1)]


@pytest.mark.parametrize("entries", [256, 10])
def test_codes_equal_plain_clustering(spark, rows, entries):
    codes, errors, books = plain_codes(rows, entries)
    found, book = vector_codes.compress_vectors(spark.createDataFrame(rows, COLUMNS).repartition(4), entries=entries)
    assert {r.id: (r.code, r.error) for r in found.collect()} == {i: (codes[i], errors[i]) for i in codes}
    assert book.tolist() == books


def test_bounds_spare_rescans(spark, rows):
    found, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, COLUMNS), entries=10)
    assert sum(r.rescans for r in found.collect()) < 420 * 4 / 2


def test_query_columns(spark, rows, tmp_path):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = plain_codes(rows)
    label = {r[0]: r[2] for r in rows}
    digest = vector_codes.codebook_digest(np.array(books))
    found = {r.vec_id: r for r in vector_code_digests(spark, str(tmp_path)).collect()}
    assert found.keys() == codes.keys()
    for i, r in found.items():
        assert r.code == "".join(f"{c:02x}" for c in codes[i])
        assert (r.error, r.label_error) == (errors[i], sum(e for j, e in errors.items() if label[j] == label[i]))
        assert r.codebooks_sha256 == digest


def test_few_and_no_vectors(spark):
    one, book = vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5, -0.5, 0.25, 0.0], None, "", 0)], COLUMNS))
    assert [(r.code, r.error) for r in one.collect()] == [([0, 0, 0, 0], 0)]
    assert book.tolist() == [[[512]], [[-512]], [[256]], [[0]]]
    for rows in ([], [(1, None, 1, "", 0)], [(1, [], 1, "", 0)]):
        found, book = vector_codes.compress_vectors(spark.createDataFrame(rows, COLUMNS))
        assert found.count() == 0 and book.size == 0
