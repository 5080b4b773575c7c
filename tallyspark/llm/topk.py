"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments, and each segment is described by its mean and
its deviation from it. These bound the distance of two vectors from below, and
so their inner product from above. Queries and candidates meet in blocks; in a
pair of blocks, bounds are computed from one segment on to finer ones, pairs
that cannot reach a query's current k-th score are left aside after each, and
the rest is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 16384
CANDIDATE_BLOCK = 8192
SEGMENTS = (1, 4, 16)
#: Queries of a block that are bounded at a time, which bounds memory.
QUERY_ROWS = 256
#: Candidates whose exact scores give a first k-th score.
FIRST_LOOK = 64


def scaled(vector: Column, scale: int) -> Column:
    """Whole-number components ``floor(scale * x)``; null if any is null or not finite."""
    wide = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(False)), wide)


def segment_sketch(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, weighed so that two sketches' inner product bounds that of the vectors."""
    parts = np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1)
    means = np.stack([p.sum(axis=1) / np.sqrt(max(p.shape[1], 1)) for p in parts], axis=1)
    spread = np.stack([np.sqrt(np.maximum((p * p).sum(axis=1) - m * m, 0)) for p, m in zip(parts, means.T, strict=True)], axis=1)
    return np.concatenate([means, spread], axis=1)


def _ranked(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The first k of each query by falling score and rising row."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], row[first], score[first]


def in_play(queries: np.ndarray, least: np.ndarray, sketches: list[np.ndarray], alive: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows that some query may still use, and by which, before the first resolution and after each.

    A finer sketch is compared for those rows only.
    """
    some = np.flatnonzero(alive.any(axis=0))
    alive = alive[:, some]
    yield some, alive
    for segments, sketch in zip(SEGMENTS, sketches, strict=True):
        alive = alive & (segment_sketch(queries, segments) @ sketch[:, some] >= least[:, None])
        left = alive.any(axis=0)
        some, alive = some[left], alive[:, left]
        yield some, alive


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Per query its k best rows of a block: query positions, row positions, scores. ``ids`` must rise."""
    sketches = [segment_sketch(rows, n).T for n in SEGMENTS]
    longest = np.sqrt((rows * rows).sum(axis=1).max(initial=0))
    found = []
    for start in range(0, len(queries), QUERY_ROWS):
        part, own = queries[start : start + QUERY_ROWS], query_ids[start : start + QUERY_ROWS]
        least = np.full(len(part), -np.inf)
        look = max(FIRST_LOOK, 2 * k)
        if len(rows) > 4 * look:
            # The rows with the highest coarse bounds give each query a k-th score to beat.
            first = np.argpartition(segment_sketch(part, SEGMENTS[-1]) @ sketches[-1], -look, axis=1)[:, -look:]
            scores = np.einsum("qd,qfd->qf", part, rows[first])
            scores[ids[first] == own[:, None]] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k]
        # Scores are whole numbers; the rest of the slack is for rounding in the bounds.
        slack = 0.5 + 1e-9 * np.sqrt((part * part).sum(axis=1)) * longest
        for some, alive in in_play(part, least - slack, sketches, ids[None, :] != own[:, None]):
            pass
        # The survivors' exact scores, computed as one block.
        exact = part @ rows[some].T
        query, row = np.nonzero(alive & (exact >= least[:, None]))
        query, row, score = _ranked(query, some[row], exact[query, row], k)
        found.append((query + start, row, score))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _search(k: int):
    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        def block(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            t = t.sort_by("id").combine_chunks()
            ids = t["id"].to_numpy()
            flat = np.array(t["vector"].combine_chunks().flatten(), np.float64)
            return ids, flat.reshape(len(ids), -1)

        if not len(left) or not len(right):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        (query_ids, queries), (ids, rows) = block(left), block(right)
        query, row, score = best_of_block(queries, query_ids, rows, ids, k)
        return pa.table({"query_id": query_ids[query], "vec_id": ids[row], "score": score.astype(np.int64)})

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` with the highest inner products: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)``, so scores are whole numbers, exact
    up to 2^53. Ties go to the smaller id; a query never finds its own id.
    Vectors that are null or hold null or non-finite components take no part,
    nor do null ids; vectors meet only those of their own length.
    """
    def blocks(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        rows = df.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), scale).alias("vector")).dropna()
        count = -(-max(df.count(), 1) // size)
        return rows.select("*", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)), count

    left, left_blocks = blocks(queries, QUERY_BLOCK, "q")
    right, right_blocks = blocks(vectors, CANDIDATE_BLOCK, "c")
    left = left.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1))))
    right = right.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(left_blocks - 1))))
    keys = ["length", "q", "c"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
