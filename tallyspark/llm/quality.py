"""A quality classifier: supervised subword embeddings with a softmax output.

Words, pairs of neighbouring words and runs of characters are hashed to
buckets, each with a learned vector. A document is the average of its vectors;
a linear layer and a softmax give its class. Training is stochastic gradient
descent in numpy on a bounded sample of labelled documents, in one task; every
document is scored over its whole text. Since scoring is linear up to the
softmax, a trained bucket needs one number, not its vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import body, map_rows

BUCKET_BITS = 18
DIMENSIONS = 8
#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 3000
EPOCHS = 12
RATE = 0.4
SEED = 7
#: Lengths of hashed runs, in bytes.
RUNS = (3, 4)
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(1099511628211)


def _bucket(hashed: np.ndarray) -> np.ndarray:
    return ((hashed * _PRIME) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(text: bytes) -> np.ndarray:
    """Buckets of a text's words, word pairs and byte runs, repeats included. Empty for an empty text."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    if not len(data):
        return np.empty(0, np.int64)
    found = []
    run = data
    for length in range(2, max(RUNS) + 1):
        run = run[:-1] * _BASE + data[length - 1 :]
        if length in RUNS:
            found.append(_bucket(run + np.uint64(length)))
        if not len(run):
            break
    # Words between ASCII white space; a word's hash is a sum over its bytes, weighed by place.
    space = (data == 33) | ((data >= 10) & (data <= 14))
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    starts, ends = edge[::2], edge[1::2]
    if len(starts):
        place = np.arange(len(data), dtype=np.uint64) - np.repeat(np.append(starts, len(data)), np.diff(np.concatenate([[0], starts[1:], [len(data), len(data)]]))).astype(np.uint64)
        mixed = np.where(space, np.uint64(0), (data + place * np.uint64(257)) * _PRIME)
        mixed ^= mixed >> np.uint64(29)
        words = np.add.reduceat(mixed * _BASE, starts)
        found.append(_bucket(words))
        found.append(_bucket(words[:-1] * _BASE + words[1:]))
    return np.concatenate(found)


def train(texts: list[bytes], labels: list[int]) -> tuple[np.ndarray, float]:
    """Each bucket's part in the log odds of label 1, and the constant part."""
    rng = np.random.default_rng(SEED)
    size = 1 << BUCKET_BITS
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (size, DIMENSIONS)).astype(np.float32)
    output, constant = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    rows = []
    for text in texts:
        bucket, n = np.unique(features(text), return_counts=True)
        rows.append((bucket.astype(np.int32), (n / max(n.sum(), 1)).astype(np.float32)))
    steps = EPOCHS * len(rows)
    done = 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            rate = RATE * (1 - done / steps)
            done += 1
            bucket, share = rows[i]
            hidden = share @ vectors[bucket]
            logits = hidden @ output + constant
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= rate * np.outer(hidden, error)
            constant -= np.float32(rate * 0.1) * error
            # Shares are small, so a bucket's step is scaled by the number of buckets.
            vectors[bucket] -= np.float32(rate * len(bucket)) * np.outer(share, back)
    odds = output[:, 1] - output[:, 0]
    return vectors @ odds, float(constant[1] - constant[0])


def score(text: bytes, parts: np.ndarray, constant: float) -> float:
    """The probability of label 1."""
    found = features(text)
    logit = constant + (float(parts[found].mean()) if len(found) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(logit, -60, 60))))


def fit(labelled: DataFrame, id_col: str, text_col: str, label_col: str, most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Learn from at most ``most`` rows, the first by a hash of their ids. ``labelled``: id, text, label 0 or 1.

    Without rows of both labels there is nothing to learn: all scores are then
    the share of label 1, or one half without any rows.
    """
    # The ids are chosen before texts are read into the sample's one task.
    sample = labelled.select(body(text_col).alias("body"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("place"))
    sample = sample.filter("label in (0, 1)").orderBy("place", "body").limit(most)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            labels += batch.column(1).to_pylist()
        if len(set(labels)) == 2:
            parts, constant = train(texts, labels)
        else:
            parts, constant = np.zeros(1 << BUCKET_BITS), {0: -60.0, 1: 60.0}.get(next(iter(labels), None), 0.0)
        parts = parts.astype("<f4").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([parts], pa.binary()), pa.array([constant], pa.float64())], ["parts", "constant"])

    parts, constant = sample.select("body", "label").repartition(1).mapInArrow(learn, "parts binary, constant double").first() or (b"", 0.0)
    return (np.frombuffer(bytes(parts), "<f4") if parts else np.zeros(1 << BUCKET_BITS, np.float32)), constant


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and ``score``, the probability of label 1. Null texts count as empty and get the model's constant."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(
        docs.select(id_col, body(text_col)), lambda text: (score(text, *shared.value),), f"`{id_col}` {kind}, score double", ["score"], [pa.float64()]
    )


def keep_good(docs: DataFrame, model: tuple[np.ndarray, float], least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def good(texts):
        return texts.map(lambda text: score(text, *shared.value) >= least)

    return docs.filter(good(body(text_col)))
