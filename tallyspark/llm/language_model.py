"""Scoring texts with a smoothed n-gram model, run as a weighted automaton.

The model's states are the contexts it knows. From a state, a word either has
an arc of its own or the traversal follows the failure arc to the next shorter
context, at a cost. A text is read once from left to right.

Counts cover the whole corpus. Words and n-grams that make up at least a
2^-20th of all tokens become arcs; there can be no more than 2^20 of them for
each length, so the automaton fits every executor at any input size. What all
rarer words and n-grams add to the automaton's path comes from their counts.

Texts are stored once, as blocks of word numbers. A block sends each of its
distinct n-grams once, as a 64-bit key, to be counted with those of all other
blocks, and gets the counts back in the order of its keys, without the keys.
Keys of common words are exact; others are hashes, so of N distinct n-grams
about N^2 / 2^64 share their count with another.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.rows import body
from tallyspark.plans.storage import cut_lineage, run_folder, write_table

#: Tokens from which a block is full, and the most tokens of the corpus for each group of keys counted together. Both bound a task's memory.
BLOCK_TOKENS = 1 << 20
GROUP_TOKENS = 1 << 22
#: The token after a text's last word; no word can hold this byte.
END = b"\n"
#: Added to each count of a single word.
ADDED = 0.1
#: Taken from each count of an n-gram for the words not seen after its context.
DISCOUNT = 0.75
#: One over the share of all tokens from which words and n-grams become arcs.
ARC_SHARE = 1 << 20
_WORD_BITS = 21
#: Set in the codes of words that are not common.
_RARE = 1 << 63


def tokens(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z only) between ASCII white space, then the end token."""
    words = text.lower().split()
    words.append(END)
    return words


def word_counts(docs: DataFrame) -> DataFrame:
    """Per word its count in training rows and in all rows. ``docs``: body, train."""
    types = {"word": pa.binary(), "train": pa.int64(), "total": pa.int64()}

    def count(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            train, other = Counter(), Counter()
            for text, learn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                (train if learn else other).update(tokens(text))
            for counts, learnt in ((train, True), (other, False)):
                n = np.fromiter(counts.values(), np.int64, len(counts))
                arrays = [pa.array(counts.keys(), pa.binary()), pa.array(n if learnt else n * 0), pa.array(n)]
                yield pa.RecordBatch.from_arrays(arrays, list(types))

    found = docs.select("body", "train").mapInArrow(count, "word binary, train long, total long")
    return found.groupBy("word").agg(F.sum("train").alias("train"), F.sum("total").alias("total"))


def _pack(values: np.ndarray) -> bytes:
    """An array of numbers, compressed byte by byte: first the lowest byte of each, then the next."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    """The array that :func:`_pack` was given."""
    n, size = int.from_bytes(packed[:8]), np.dtype(kind).itemsize
    planes = pa.decompress(packed[8:], decompressed_size=n * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, n).T).view(kind).ravel()


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits; different ones stay different."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def write_blocks(docs: DataFrame, common: Broadcast, folder: str) -> None:
    """Store the texts of ``docs`` (id, body, train) as blocks of word numbers, in a table bucketed by block.

    ``common`` numbers the common words. ``words`` are the codes of a block's
    distinct words, ``tokens`` their places in it.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def blocks(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def full() -> pa.RecordBatch:
            codes = np.fromiter((common.value.get(w, -1) for w in places), np.int64, len(places)).astype(np.uint64)
            for i in np.flatnonzero(codes >= _RARE):
                codes[i] = int.from_bytes(hashlib.blake2b(words[i], digest_size=8).digest()) | _RARE
            # The most frequent word of the block gets number 0, so that most numbers are small.
            joined = np.concatenate(found)
            order = np.argsort(-np.bincount(joined, minlength=len(codes)), kind="stable")
            rank = np.empty(len(codes), np.uint32)
            rank[order] = np.arange(len(codes), dtype=np.uint32)
            rows = pa.concat_arrays(ids)
            arrays = [
                pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([_pack(np.array(learn, np.uint8))]),
                pa.array([_pack(np.array(list(map(len, found)), np.int64))]), pa.array([_pack(codes[order])]), pa.array([_pack(rank[joined])]),
            ]
            return pa.RecordBatch.from_arrays(arrays, ["ids", "train", "lengths", "words", "tokens"])

        places, ids, learn, found, size = defaultdict(), [], [], [], 0
        places.default_factory = places.__len__
        for batch in source:
            for i, text in enumerate(batch.column(1)):
                text_tokens = tokens(text.as_py())
                found.append(np.fromiter(map(places.__getitem__, text_tokens), np.int64, len(text_tokens)))
                ids.append(batch.column(0).slice(i, 1))
                learn.append(batch.column(2)[i].as_py())
                size += len(text_tokens)
                if size >= BLOCK_TOKENS:
                    words = list(places)
                    yield full()
                    places.clear()
                    ids, learn, found, size = [], [], [], 0
        if found:
            words = list(places)
            yield full()

    spark = docs.sparkSession
    stored = docs.select("id", "body", "train").mapInArrow(blocks, f"ids array<{kind}>, train binary, lengths binary, words binary, tokens binary")
    # In buckets, so that the texts stay where they are when their counts come back.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored.withColumn("block", F.monotonically_increasing_id()).write.bucketBy(buckets, "block").option("path", f"{folder}/blocks").saveAsTable(_table_name(folder))


class Block:
    """A stored block: its texts' tokens, and its distinct n-grams' sorted ``keys``.

    ``where[k]`` holds for each token the place in ``keys`` of the n-gram of
    k + 1 words that ends there, or ``len(keys)`` if the text has too few words.
    """

    def __init__(self, row: dict, order: int) -> None:
        self.lengths, self.train = _unpack(row["lengths"], np.int64), _unpack(row["train"], np.uint8)
        words, places = _unpack(row["words"], np.uint64), _unpack(row["tokens"], np.uint32)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words = np.where(words < _RARE, words, np.uint64(_RARE)).astype(np.int64)[places]  # negative if rare
        at = np.arange(len(places)) - np.repeat(self.starts, self.lengths)
        spread = _mixed(words)
        single = spread[places]
        keys, fits = [single], []
        for length in range(2, order + 1):
            longer = single.copy()
            longer[1:] = _mixed(keys[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:] + np.uint64(length))
            keys.append(longer)
            fits.append(np.flatnonzero(at >= length - 1))
        self.keys, found = np.unique(np.concatenate([spread, *(k[f] for k, f in zip(keys[1:], fits, strict=True))]), return_inverse=True)
        self.where, begin = [found[: len(words)][places]], len(words)
        for fit in fits:
            where = np.full(len(places), len(self.keys))
            where[fit] = found[begin : begin + len(fit)]
            self.where.append(where)
            begin += len(fit)

    def counted(self, row: dict, whole: float) -> None:
        """Take the counts of all keys: ``n`` by length and token, and ``log``, the log10 probability of a seen n-gram's last word."""
        answers = np.concatenate([_unpack(a["counts"], np.uint64) for a in row["answers"]])
        self.total, self.asked, self.first = (answers >> np.uint64(2)).astype(np.int64), answers & np.uint64(2) > 0, answers & np.uint64(1) > 0
        total = np.append(self.total, 0)
        self.n = [total[w] for w in self.where]
        self.log = [np.log10(self.n[0] + ADDED) - whole]
        for shorter, n in zip(self.n, self.n[1:], strict=False):
            log = np.zeros(len(n))
            seen = np.flatnonzero(n)
            # A context never ends a text, so a word follows each time it occurs.
            log[seen] = np.log10((n[seen] - DISCOUNT) / shorter[seen - 1])
            self.log.append(log)


def ngram_counts(blocks: DataFrame, order: int, all_tokens: int) -> DataFrame:
    """For each block its answers: by group of keys, in the order of the keys, four times the count in training rows.

    2 is added if other rows hold the n-gram too, 1 in one of the blocks that hold it.
    """
    bits = max(all_tokens // GROUP_TOKENS, 1).bit_length()

    def ask(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row, order)
                learn = np.repeat(block.train, block.lengths)
                size = len(block.keys) + 1
                train = sum(np.bincount(w, learn, size) for w in block.where)[:-1].astype(np.int64)
                other = sum(np.bincount(w, minlength=size) for w in block.where)[:-1] > train
                counts = (train << 1 | other).astype(np.uint64)
                cuts = np.searchsorted(block.keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
                split = zip(np.split(block.keys, cuts), np.split(counts, cuts), strict=True)
                cells = [(part, row["block"], _pack(np.diff(keys, prepend=np.uint64(0))), _pack(n)) for part, (keys, n) in enumerate(split) if len(keys)]
                yield pa.RecordBatch.from_pydict(dict(zip(("part", "block", "keys", "counts"), zip(*cells, strict=True), strict=True)))

    def add(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("block")
        keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in asked["keys"].to_pylist()]
        counts = np.concatenate([_unpack(n, np.uint64) for n in asked["counts"].to_pylist()])
        _, first, found = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(found, counts >> np.uint64(1)).astype(np.uint64) << np.uint64(2)
        total |= (np.bincount(found, counts & np.uint64(1)) > 0).astype(np.uint64) << np.uint64(1)
        answers = total[found]
        answers[first] |= np.uint64(1)
        parts = np.split(answers, np.cumsum(list(map(len, keys)))[:-1])
        return pa.table({"block": asked["block"], "part": asked["part"], "counts": pa.array(map(_pack, parts), pa.binary())})

    asked = blocks.drop("ids").mapInArrow(ask, "part long, block long, keys binary, counts binary")
    return asked.groupBy("part").applyInArrow(add, "block long, part long, counts binary")


@dataclass
class Automaton:
    """States, arcs and failure arcs of the model. State 0 knows no context.

    ``arcs`` maps ``state << 21 | word`` to the next state and the arc's log10
    probability; ``fail`` and ``penalty`` give a state's failure arc.
    ``contexts`` are the sorted keys of the contexts that have a state,
    ``costs`` their failure arcs' penalties, ``with_arc`` the sorted keys of
    the n-grams of two or more words that have an arc.
    """

    words: dict[bytes, int]
    arcs: dict[int, tuple[int, float]]
    whole: float
    fail: list[int] = field(default_factory=lambda: [0])
    penalty: list[float] = field(default_factory=lambda: [0.0])
    contexts: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    costs: np.ndarray = field(default_factory=lambda: np.empty(0))
    with_arc: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    def path(self, text: list[int]) -> float:
        """The log10 probability along a text's path; words without an arc (negative) only lead back to state 0."""
        arcs, fail, penalty = self.arcs, self.fail, self.penalty
        state, path = 0, 0.0
        for word in text:
            if word < 0:
                while state:
                    path += penalty[state]
                    state = fail[state]
                continue
            while (arc := arcs.get(state << _WORD_BITS | word)) is None:
                path += penalty[state]
                state = fail[state]
            state = arc[0]
            path += arc[1]
        return path

    def added(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What words and n-grams without an arc add at each token, and the tokens and keys of contexts whose penalty is still to be added."""
        size = len(block.keys) + 1
        cost, has_state, has_arc = np.zeros(size), np.zeros(size, bool), np.zeros(size, bool)
        at, held = _places(block.keys, self.contexts)
        cost[at], has_state[at] = self.costs[held], True
        has_arc[_places(block.keys, self.with_arc)[0]] = True
        added = np.where(block.words < 0, block.log[0], 0.0)
        tokens_left, keys_left = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for k in range(1, len(block.n)):
            fits = np.flatnonzero(block.where[k] < size - 1)
            seen, context = block.n[k][fits] > 0, block.where[k - 1][fits - 1]
            rare = seen & ~has_arc[block.where[k][fits]]
            at = fits[rare]
            added[at] += block.log[k][at] - block.log[k - 1][at] - cost[context[rare]]
            left = ~seen & (block.n[k - 1][fits - 1] > 0) & ~has_state[context]
            tokens_left.append(fits[left])
            keys_left.append(block.keys[context[left]])
        return added, np.concatenate(tokens_left), np.concatenate(keys_left)

    def log_prob(self, state: int, word: int) -> float:
        """The log10 probability of ``word`` from ``state``."""
        cost = 0.0
        while (arc := self.arcs.get(state << _WORD_BITS | word)) is None:
            cost += self.penalty[state]
            state = self.fail[state]
        return cost + arc[1]

    def next_state(self, state: int, word: int) -> int:
        """The state after ``word`` is read from ``state``."""
        while (arc := self.arcs.get(state << _WORD_BITS | word)) is None:
            state = self.fail[state]
        return arc[0]


def _places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``keys`` hold any of ``wanted``, and which of those."""
    at = np.searchsorted(keys, wanted)
    held = np.flatnonzero(np.append(keys, np.uint64(0))[at] == wanted)
    held = held[at[held] < len(keys)]
    return at[held], held


def contexts_and_arcs(blocks: DataFrame, order: int, whole: float, least: float) -> DataFrame:
    """Per n-gram its key, length, context (a key), last word, log (its log10 probability) and penalty, if it is a context.

    ``word`` is null unless all its words are common and it occurs at least ``least`` times in training rows. Other
    n-grams are listed only if they are contexts that other rows hold too, as training rows never need their penalty.
    """
    types = {
        "key": pa.int64(), "length": pa.int32(), "context": pa.int64(), "word": pa.int32(),
        "n": pa.int64(), "log": pa.float64(), "followers": pa.int64(), "given": pa.float64(),
    }

    def listed(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row, order)
                block.counted(row, whole)
                size = len(block.keys)
                # A token at which each n-gram ends, by length.
                ends = []
                for where in block.where:
                    end = np.full(size + 1, -1)
                    end[where] = np.arange(len(where))
                    ends.append(end[:-1])
                single = common = block.words >= 0
                for k, end in enumerate(ends):
                    followers, given = np.zeros(size), np.zeros(size)
                    if k + 1 < order:
                        last = ends[k + 1][(ends[k + 1] >= 0) & block.first & (block.total > 0)]
                        context = block.where[k][last - 1]
                        followers, given = np.bincount(context, minlength=size), np.bincount(context, 10 ** block.log[k][last], size)
                    common = common & np.roll(single, k)
                    often = (end >= 0) & common[end] & (block.total >= (max(least, 1) if k else 1))
                    kept = np.flatnonzero((end >= 0) & ((followers > 0) & (often | block.asked) | often & block.first & (k > 0)))
                    at = end[kept]
                    before = block.keys[block.where[k - 1][at - 1]] if k else np.zeros(len(at), np.uint64)
                    columns = [
                        block.keys[kept].view(np.int64), np.full(len(at), k + 1), before.view(np.int64), np.maximum(block.words[at], 0),
                        block.total[kept], block.log[k][at], followers[kept].astype(np.int64), given[kept],
                    ]
                    arrays = [pa.array(c, mask=~often[kept] if name == "word" else None).cast(t) for c, (name, t) in zip(columns, types.items(), strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, list(types))

    found = blocks.drop("ids").mapInArrow(listed, "key long, length int, context long, word int, n long, log double, followers long, given double")
    followers, least_share = F.sum("followers"), F.lit(1e-12)
    penalty = F.log10(F.greatest(followers * DISCOUNT / F.max("n"), least_share) / F.greatest(1 - F.sum("given"), least_share))
    return found.groupBy("key").agg(
        *(F.max(c).alias(c) for c in ("length", "context", "word", "log")), F.when(followers > 0, penalty).alias("penalty")
    )


def build(counts: DataFrame, docs: DataFrame, order: int, share: int = ARC_SHARE, folder: str | None = None) -> tuple[Automaton, int, int]:
    """The automaton, the number of training tokens and of distinct ones. ``counts``: as of :func:`word_counts`.

    ``docs``: body, train and, if the texts are to be scored, id. Their counted blocks can then be read
    by :func:`counted_blocks`, and ``folder``/ngrams holds the table of :func:`contexts_and_arcs`.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "language_model")
    all_train, all_total, distinct = counts.agg(F.sum("train"), F.sum("total"), F.count_if(F.col("train") > 0)).first()
    all_train, all_total = all_train or 0, all_total or 0
    common = counts.filter(F.col("total") * share >= all_total).toArrow().sort_by("word")
    words = {w: i for i, w in enumerate(common["word"].to_pylist())}
    whole = math.log10(all_train + ADDED * (distinct + 1))
    own = (np.log10(common["train"].to_numpy().astype(float) + ADDED) - whole).tolist()
    model = Automaton(words, {w: (0, p) for w, p in enumerate(own)}, whole)

    if "id" not in docs.columns:
        docs = docs.withColumn("id", F.lit(0))
    write_blocks(docs, spark.sparkContext.broadcast(words), folder)
    write_table(ngram_counts(spark.table(_table_name(folder)), order, all_total), f"{folder}/answers")
    found = cut_lineage(spark, contexts_and_arcs(counted_blocks(spark, folder), order, whole, all_train / share), f"{folder}/ngrams")
    found = found.filter("word is not null").select("length", "key", "context", "word", "log", "penalty").toArrow()
    found = found.sort_by([("length", "ascending"), ("key", "ascending")]).to_pylist()

    arc_of = dict(zip(_mixed(np.arange(len(words), dtype=np.uint64)).view(np.int64).tolist(), range(len(words)), strict=True))
    states: dict[int, int] = {}
    for length in range(1, order + 1):
        ngrams = [g for g in found if g["length"] == length]
        for g in ngrams if length > 1 else ():
            state = states[g["context"]]
            arc_of[g["key"]] = state << _WORD_BITS | g["word"]
            model.arcs[arc_of[g["key"]]] = (model.next_state(model.fail[state], g["word"]), g["log"])
        contexts = [g for g in ngrams if g["penalty"] is not None]
        for g in contexts:
            # A context's failure arc leads where its own last arc led so far: to the longest shorter context.
            model.fail.append(model.arcs[arc_of[g["key"]]][0])
            model.penalty.append(g["penalty"])
            states[g["key"]] = len(model.fail) - 1
        for g in contexts:
            model.arcs[arc_of[g["key"]]] = (states[g["key"]], model.arcs[arc_of[g["key"]]][1])
    keys = np.array(list(states), np.int64).view(np.uint64)
    by_key = np.argsort(keys)
    model.contexts, model.costs = keys[by_key], np.array(model.penalty[1:])[by_key]
    model.with_arc = np.sort(np.array([g["key"] for g in found if g["length"] > 1], np.int64).view(np.uint64))
    return model, all_train, distinct


def _table_name(folder: str) -> str:
    """The name of the table of blocks in a run's folder."""
    return "language_model_" + folder.rstrip("/").rpartition("/")[2]


def counted_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks that :func:`build` stored, each with its answers."""
    answers = spark.read.schema("block long, part long, counts binary").parquet(f"{folder}/answers")
    answers = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "counts"))).alias("answers"))
    return spark.table(_table_name(folder)).join(answers, "block")


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 2, share: int = ARC_SHARE) -> DataFrame:
    """Per row: its id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities of the text).

    The model learns from the rows that ``train`` holds for. ``base_score`` uses
    single words only, each count raised by 0.1; ``score`` uses contexts of up
    to ``order - 1`` words. A null text counts as empty: its only token is the
    end. Ids may be null or repeated; each row is scored alone.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), body(text_col).alias("body"), F.coalesce(train, F.lit(False)).alias("train"))
    folder = run_folder(spark, "language_model")
    counts = cut_lineage(spark, word_counts(rows), f"{folder}/words")
    model, all_train, _ = build(counts, rows, order, share, folder)
    shared = spark.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def score(source: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in source:
            for i in range(len(batch)):
                ids, row = batch["ids"][i].values, batch.drop_columns(["ids"]).slice(i, 1).to_pylist()[0]
                block = Block(row, order)
                block.counted(row, model.whole)
                added, tokens_left, keys_left = model.added(block)
                starts, words = block.starts, block.words.tolist()
                path = [model.path(words[s : s + n]) for s, n in zip(starts.tolist(), block.lengths.tolist(), strict=True)]
                text_of = np.searchsorted(starts, tokens_left, side="right") - 1
                by_text = np.argsort(text_of, kind="stable")
                ends = np.searchsorted(text_of[by_text], np.arange(len(ids) + 1)).astype(np.int32)
                columns = {
                    "id": ids, "n_tokens": block.lengths, "n_known": np.add.reduceat((block.n[0] > 0).astype(np.int64), starts),
                    "base_score": np.add.reduceat(block.log[0], starts), "path": np.add.reduceat(added, starts) + path,
                    "contexts": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys_left[by_text].view(np.int64))),
                }
                yield pa.RecordBatch.from_pydict(columns)

    scored = counted_blocks(spark, folder).mapInArrow(
        score, f"id {kind}, n_tokens long, n_known long, base_score double, path double, contexts array<long>"
    )
    scored = cut_lineage(spark, scored.withColumn("row", F.monotonically_increasing_id()), f"{folder}/scored")
    # These contexts have no state, so they are below the share of the words or training tokens: none is a hot key.
    penalties = spark.read.schema("key long, penalty double").parquet(f"{folder}/ngrams")
    left = scored.select("row", F.explode("contexts").alias("key")).join(penalties, "key").groupBy("row").agg(F.sum("penalty").alias("left"))
    return scored.join(left, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(all_train).cast("long").alias("train_tokens"),
        "base_score", (F.col("path") + F.coalesce("left", F.lit(0.0))).alias("score"),
    )
