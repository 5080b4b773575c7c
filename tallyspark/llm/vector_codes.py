"""Compressing vectors to short codes, one entry of a codebook for each part.

Codebooks are improved in rounds: every part goes to its nearest entry, and
each entry moves to the mean of its parts. Most parts keep their entry from
round to round, so a vector remembers how far the second-nearest entry was and
in which round that was measured. An entry has come closer by at most its net
displacement since that round, the norm of the sum of its moves, which is less
than the sum of their norms. Only if that bound does not rule out a change are
all entries compared again.

All arithmetic is on whole numbers, so results do not depend on the order of
rows or the number of machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.plans.storage import cut_lineage, run_folder

#: Rows whose distances to all entries are held at once.
_ROWS = 4096


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """Per usable row: id, label and x, its components as whole numbers. Null or non-finite components make a row unusable."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.filter(F.forall("v", finite)).select("id", "label", F.transform("v", lambda x: F.floor(x * scale)).alias("x"))


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """A list column as rows x parts x width."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1).astype(float)


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row its nearest entry (the first of equals), the squared distance to it and the distance to the next one."""
    apart = (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)
    code = apart.argmin(1)
    rows = np.arange(len(x))
    own = apart[rows, code]
    apart[rows, code] = np.inf
    return code, own, np.sqrt(apart.min(1))


def reassign(x: np.ndarray, code: np.ndarray, other: np.ndarray, stamp: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, int]:
    """Each row's nearest entry in the last codebook of ``history``. Updates code, other and stamp; returns squared distances and the number of rescans.

    ``other`` is the distance to the second-nearest entry in round ``stamp``; -1 if never measured.
    """
    now = len(history) - 1
    moved = np.sqrt(((history - history[now]) ** 2).sum(2))  # round x entry: net displacement since then
    at = np.arange(len(moved))
    most = moved.argmax(1)
    largest = moved[at, most].copy()
    moved[at, most] = 0
    second = moved.max(1)
    own = ((x - history[now][code]) ** 2).sum(1)
    # An entry's own displacement cannot bring a rival closer.
    closer = np.where(code == most[stamp], second[stamp], largest[stamp])
    bound = (other - closer) * (1 - 1e-9) - 1e-6
    again = np.flatnonzero(~((bound > 0) & (own < bound * bound)))
    for start in range(0, len(again), _ROWS):
        rows = again[start : start + _ROWS]
        code[rows], own[rows], other[rows] = nearest(x[rows], history[now])
        stamp[rows] = now
    return own, len(again)


def _assign(assigned: DataFrame, history: np.ndarray, schema: str) -> DataFrame:
    """All rows with the codes, bounds and stamps of a new round. ``history``: round x part x entry x width."""
    parts = history.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"], parts)
            code, stamp = (batch[c].flatten().to_numpy().reshape(-1, parts).copy() for c in ("code", "stamp"))
            other = batch["other"].flatten().to_numpy().reshape(-1, parts).copy()
            error, rescans = np.zeros(len(x)), np.zeros(len(x), np.int64)
            for p in range(parts):
                state = [np.ascontiguousarray(s[:, p]) for s in (code, other, stamp)]
                own, again = reassign(x[:, p], *state, history[:, p])
                code[:, p], other[:, p], stamp[:, p] = state
                error += own
                rescans[0] += again
            lists = [pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * parts, a.ravel()) for a in (code, other, stamp)]
            arrays = [batch["id"], batch["label"], batch["x"], *lists, pa.array(error.astype(np.int64)), pa.array(rescans)]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "label", "x", "code", "other", "stamp", "error", "rescans"])

    return assigned.select("id", "label", "x", "code", "other", "stamp").mapInArrow(run, schema)


def _means(assigned: DataFrame, before: np.ndarray) -> np.ndarray:
    """The codebooks after each entry moved to the floor of its parts' mean; unused entries stay."""
    parts, entries, width = before.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(len(batch), parts, width)
            code = batch["code"].flatten().to_numpy().reshape(-1, parts)
            for p in range(parts):
                np.add.at(sums[p], code[:, p], x[:, p])
                n[p] += np.bincount(code[:, p], minlength=entries)
        part, entry = np.nonzero(n)
        lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * width, sums[part, entry].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(n[part, entry]), lists], ["part", "entry", "n", "sums"])

    found = assigned.select("x", "code").mapInArrow(run, "part long, entry long, n long, sums array<long>")
    total = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    after = before.copy()
    for row in total.collect():  # parts x entries rows
        after[row.part, row.entry] = [s // row.n for s in row.sums]
    return after


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part x entry x width).

    Per row: id, label, ``code`` (an entry for each part), ``error`` (squared
    distance to the coded vector, in units of 1/``scale``) and ``rescans``.
    The codebooks begin as the vectors with the smallest ids; of equal
    distances the first entry wins. Left out are rows whose vector is null,
    holds null or non-finite components, or is not as long as the one with the
    smallest id, or whose id is null. A length must be a multiple of
    ``parts``. Repeated ids are coded each alone. Components may reach 2^20 in
    size after scaling; distances are exact up to there.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector_codes")
    rows = whole_vectors(vectors, id_col, vector_col, label_col, scale).filter(F.col("id").isNotNull())
    first = [r.x for r in rows.select("id", "x").orderBy("id", "x").limit(entries).collect()]
    length = len(first[0]) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = [x for x in first if len(x) == length]
    width = length // parts
    book = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    kinds = {c: vectors.schema[n].dataType.simpleString() for c, n in (("id", id_col), ("label", label_col))}
    schema = f"id {kinds['id']}, label {kinds['label']}, x array<long>, code array<long>, other array<double>, stamp array<long>, error long, rescans long"
    if not width:
        return spark.createDataFrame([], schema).select("id", "label", "code", "error", "rescans"), book
    fill = lambda value, kind: F.array_repeat(F.lit(value).cast(kind), parts)
    rows = rows.filter(F.size("x") == length)
    assigned = rows.select("*", fill(0, "long").alias("code"), fill(-1, "double").alias("other"), fill(0, "long").alias("stamp"))
    history = [book]
    for step in range(rounds + 1):
        assigned = cut_lineage(spark, _assign(assigned, np.array(history, float), schema), f"{folder}/{step}")
        if step < rounds:
            history.append(_means(assigned, history[-1]))
    return assigned.select("id", "label", "code", "error", "rescans"), history[-1]


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as decimal text joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
