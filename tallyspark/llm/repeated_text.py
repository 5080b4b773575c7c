"""Removing passages that occur more than once, from a sorted array of suffixes.

A string of ``LENGTH`` bytes that starts at two places is found where the two
suffixes lie next to each other in sorted order with that many bytes in common.
Not every suffix needs sorting. Each window of ``LENGTH`` bytes chooses one
anchor among its first positions, by a hash of the bytes that follow it, so
equal windows choose the same anchor. Suffixes are sorted at anchors only, and
only where those first bytes occur elsewhere too. What stands left of an anchor
is sorted backwards in the same way: two windows are equal exactly when both
sides have enough bytes in common.

Tasks sort their suffixes into runs. Runs travel front-coded: a suffix is
stored as the number of bytes it shares with the one before it, and the rest.
A loser tree merges the runs; it keeps those numbers and looks only at bytes
beyond them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import body
from tallyspark.plans.storage import cut_lineage, run_folder

#: A text is searched for anchors in pieces of so many bytes, so that very long ones need little memory.
PIECE = 1 << 19
#: Bytes of suffixes that a task sorts at once.
RUN_BYTES = 1 << 26
#: Suffixes that one task merges, about.
MERGED_AT_ONCE = 40_000
#: First bytes that occur more often have their suffixes divided further, by the bytes left of the anchor.
CROWD = 40_000
#: Windows that a divided anchor stands for.
_FEW = 16
_ODD = 0x9E3779B97F4A7C15
_NO_BYTES = np.zeros(0, np.uint64)


class Anchors:
    """Chooses anchors for windows of ``length`` bytes, each within the first ``reach`` positions."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.reach = max(length * 4 // 5, 1)
        self.first = length - self.reach + 1  # bytes after an anchor that belong to every window choosing it
        powers = np.full(PIECE + length, _ODD, np.uint64)
        powers[0] = 1
        self.power = np.multiply.accumulate(powers)
        powers[1:] = pow(_ODD, -1, 1 << 64)
        self.inverse = np.multiply.accumulate(powers)

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Anchors of a text in order, and hashes of the ``first`` bytes after each."""
        places, hashes = [], []
        for start in range(0, len(text) - self.length + 1, PIECE):
            at, hashed = self._piece(np.frombuffer(text, np.uint8, min(PIECE + self.length - 1, len(text) - start), start))
            places.append(at + start)
            hashes.append(hashed)
        if not places:
            return np.zeros(0, np.int64), _NO_BYTES
        at, index = np.unique(np.concatenate(places), return_index=True)
        return at, np.concatenate(hashes)[index]

    def _piece(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * self.power[: len(text)], out=sums[1:])
        hashed = (sums[self.first :] - sums[: -self.first]) * self.inverse[: len(text) - self.first + 1]
        hashed ^= hashed >> np.uint64(29)
        hashed *= np.uint64(0xBF58476D1CE4E5B9)
        # The place in the lowest bits breaks ties and tells where the least hash was.
        least = (hashed & ~np.uint64((1 << 20) - 1)) | np.arange(len(hashed), dtype=np.uint64)
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        at = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        at = at[np.flatnonzero(np.diff(at, prepend=-1))]  # later windows never choose earlier places
        return at, hashed[at]


def shared_bytes(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes two strings share, given that they share ``known``."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def front_code(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Sorted strings as the bytes each shares with the one before, the lengths of the rests, and the rests."""
    shared = [0, *map(shared_bytes, suffixes, suffixes[1:])]
    rest = [s[n:] for s, n in zip(suffixes, shared, strict=True)]
    return np.array(shared, np.int32), np.array(list(map(len, rest)), np.int32), b"".join(rest)


def decode(shared: Iterable[int], lengths: Iterable[int], rests: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings of a front-coded run, each with the bytes it shares with the one before."""
    at, last = 0, b""
    for same, length in zip(shared, lengths, strict=True):
        last = last[:same] + rests[at : at + length]
        at += length
        yield last, same


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Merges sorted runs: per string the number of its run and the bytes it shares with the string before.

    Every waiting string knows how many bytes it shares with the last one that
    left. Of two, the one that shares more is smaller; only if they share
    equally many are bytes compared, from there on.
    """
    leaves = 1 << max(len(runs) - 1, 0).bit_length()
    done = (None, -1)
    waiting = [next(r, done) for r in runs] + [done] * (leaves - len(runs))
    text, shared = [t for t, _ in waiting], [n for _, n in waiting]
    losers = [-1] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser. The loser's count becomes what it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if text[a] is None:
            return a, b
        x, y = text[a], text[b]
        same = shared_bytes(x, y, shared[a])
        if same == len(x) or (same < len(y) and x[same] < y[same]):
            shared[b] = same
            return a, b
        shared[a] = same
        return b, a

    winners = list(range(leaves))
    node = leaves
    while len(winners) > 1:
        node //= 2
        played = [play(winners[i], winners[i + 1]) for i in range(0, len(winners), 2)]
        losers[node : node + len(played)] = [loser for _, loser in played]
        winners = [winner for winner, _ in played]
    winner = winners[0]
    while text[winner] is not None:
        yield winner, shared[winner]
        text[winner], shared[winner] = next(runs[winner], done)
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(right: np.ndarray, left: list[bytes], length: int, twice: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per sorted suffix, the least and most bytes left of its anchor at which a repeated window starts; -1 if none does.

    ``right``: bytes shared with the suffix before; ``left``: what precedes each
    anchor, backwards; ``twice``: more than one place has this suffix and left side.
    """
    n = len(right)
    order = sorted(range(n), key=left.__getitem__)
    back = np.array([0, *(shared_bytes(left[a], left[b]) for a, b in zip(order, order[1:], strict=False))])
    reach = np.array(list(map(len, left)))
    least, most = np.full(n, -1), np.full(n, -1)
    left_group = np.empty(n, np.int64)
    for before in range(int(reach.max(initial=-1)) + 1):
        right_group = np.cumsum(right < length - before)
        left_group[order] = np.cumsum(back < before)
        key = right_group * (n + 1) + left_group
        by_key = np.argsort(key)
        equal = key[by_key][1:] == key[by_key][:-1]
        found = twice & (sizes >= length - before) & (reach >= before)
        found[by_key[1:][equal]] = True
        found[by_key[:-1][equal]] = True
        most[found] = before
        least[found & (least < 0)] = before
    return least, most


def _runs(length: int, parts: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorted runs of the suffixes at given anchors. Input: text key, text, places, places in crowds."""
    anchors = Anchors(length)
    names = ["part", "shared", "lengths", "rests", "left_lengths", "lefts", "twice", "record", "key", "place"]

    def chunk(part: int, members: list[tuple]) -> pa.RecordBatch:
        suffixes: list[tuple[bytes, bytes]] = []
        twice, record = [], []
        for hashed, suffix, left, *_ in members:
            if not suffixes or suffixes[-1] != (hashed + suffix, left):
                suffixes.append((hashed + suffix, left))
                twice.append(False)
            else:
                twice[-1] = True
            record.append(len(suffixes) - 1)
        shared, lengths, rests = front_code([s for s, _ in suffixes])
        lefts = [left for _, left in suffixes]
        values = [part, shared, lengths, rests, np.array(list(map(len, lefts)), np.int32), b"".join(lefts), twice, record, [m[3] for m in members], [m[4] for m in members]]
        types = [pa.int32(), *[pa.list_(pa.int32())] * 2, pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

    def flush(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        # The hash comes first, so equal beginnings stay together and parts are of equal size.
        held.sort()
        first, part = 0, None
        for i, (hashed, *_) in enumerate(held):
            here = int.from_bytes(hashed) * parts >> 64
            if here != part:
                if i > first:
                    yield chunk(part, held[first:i])
                first, part = i, here
        if held:
            yield chunk(part, held[first:])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for key, text, places, crowded in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                chosen = [(p, anchors.reach - 1, anchors.first) for p in places]
                # Anchors in a crowd are replaced by several, each for a few windows that have more bytes in common.
                divided = {p for a in crowded for p in range(a, max(a - anchors.reach, -1), -_FEW)}
                chosen += [(p, _FEW - 1, length - _FEW + 1) for p in divided]
                for place, before, core in chosen:
                    suffix = text[place : place + length]
                    if len(suffix) < core:
                        continue
                    left = text[max(place - before, 0) : place][::-1]
                    hashed = hashlib.blake2b(suffix[:core], digest_size=8).digest()
                    held.append((hashed, suffix, left, key, place))
                    size += len(suffix) + len(left) + 200
                    if size > RUN_BYTES:
                        yield from flush(held)
                        held, size = [], 0
        yield from flush(held)

    return run


def _merge(length: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the repeated windows among all runs of one part."""

    def merge(found: pa.Table) -> pa.Table:
        rows = found.to_pylist()
        streams = [decode(r["shared"], r["lengths"], r["rests"]) for r in rows]
        left, twice, sizes, offset = [], [], [], [0]
        for r in rows:
            ends = np.cumsum([0, *r["left_lengths"]]).tolist()
            left += [r["lefts"][a:b] for a, b in zip(ends, ends[1:], strict=False)]
            twice += r["twice"]
            sizes.append(np.add(r["shared"], r["lengths"]))
            offset.append(len(left))
        at, place, right = offset[:], np.empty(len(left), np.int64), np.empty(len(left), np.int64)
        for i, (run, shared) in enumerate(merge_runs(streams)):
            place[i], right[i] = at[run], shared
            at[run] += 1
        # The hash in front of each suffix is no part of the text.
        least, most = repeated_windows(right - 8, [left[p] for p in place], length, np.array(twice, bool)[place], np.concatenate(sizes)[place] - 8)
        by_record = np.empty((2, len(left)), np.int64)
        by_record[:, place] = least, most
        spans = [[x[a:b] for a, b in zip(offset, offset[1:], strict=False)] for x in by_record]
        return pa.table({"run": found["run"], "least": pa.array(spans[0], pa.list_(pa.int64())), "most": pa.array(spans[1], pa.list_(pa.int64()))})

    return merge


def _spans(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From repeated windows of suffixes to ranges of bytes in each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record, key, place, least, most in zip(*(c for c in batch.columns), strict=True):
                at, place = record.values.to_numpy(), place.values.to_numpy()
                least, most = least.values.to_numpy()[at], most.values.to_numpy()[at]
                hit = most >= 0
                arrays = [key.values.filter(pa.array(hit)), pa.array((place - most)[hit]), pa.array((place - least)[hit] + length)]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "start", "end"])

    return run


def _text_key(text_col: str):
    """128 bits that stand for a text; equal texts share all that is found out about them."""
    return F.substring(F.unhex(F.sha2(body(text_col), 256)), 1, 16)


def repeated_spans(docs: DataFrame, text_col: str, length: int) -> DataFrame:
    """Per text with repeated strings: key, and ``spans``, the ranges of its bytes that they cover (start, end), which may overlap."""
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated_text")
    texts = docs.select(_text_key(text_col).alias("key"), body(text_col).alias("body")).filter(F.length("body") >= length)
    finder = Anchors(length)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [finder.find(t) for t in batch.column(1).to_pylist()]
            counts = np.array([len(p) for p, _ in made], np.int64)
            keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(made)), counts)))
            places, hashes = (np.concatenate(x) if x else _NO_BYTES for x in (zip(*made, strict=True) if made else ([], [])))
            yield pa.RecordBatch.from_arrays([keys, pa.array(places.astype(np.int64)), pa.array(hashes.view(np.int64))], ["key", "place", "first"])

    anchors = cut_lineage(spark, texts.mapInArrow(find, "key binary, place long, first long"), f"{folder}/anchors")
    often = anchors.groupBy("first").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    chosen = anchors.join(often, "first").groupBy("key").agg(
        F.collect_set(F.when(F.col("n") <= CROWD, F.col("place"))).alias("places"), F.collect_set(F.when(F.col("n") > CROWD, F.col("place"))).alias("crowded")
    )
    chosen = cut_lineage(spark, chosen, f"{folder}/chosen")
    total = chosen.agg(F.sum(F.size("places") + F.size("crowded") * (finder.reach // _FEW))).first()[0] or 0
    parts = max(total // MERGED_AT_ONCE, 1)
    run_schema = (
        "part int, shared array<int>, lengths array<int>, rests binary, left_lengths array<int>, lefts binary, twice array<boolean>,"
        "record array<int>, key array<binary>, place array<long>"
    )
    runs = texts.join(chosen, "key").select("key", "body", "places", "crowded").mapInArrow(_runs(length, parts), run_schema)
    runs = cut_lineage(spark, runs.withColumn("run", F.monotonically_increasing_id()), f"{folder}/runs")
    merged = runs.select("part", "run", "shared", "lengths", "rests", "left_lengths", "lefts", "twice").groupBy("part")
    windows = merged.applyInArrow(_merge(length), "run long, least array<long>, most array<long>")
    spans = runs.select("run", "record", "key", "place").join(windows, "run").select("record", "key", "place", "least", "most")
    spans = spans.mapInArrow(_spans(length), "key binary, start long, end long")
    return cut_lineage(spark, spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), f"{folder}/spans")


def merged_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that overlap or touch, joined and in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Per row: its id, n_bytes, ``spans`` (removed ranges of bytes, in order) and ``kept``, the remaining bytes.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else in the table, the same text included, overlapping or not. So
    all copies of a passage go, not all but one. Strings never cross texts and
    are judged on the texts as they come. A null text counts as empty; texts
    shorter than ``length`` stay whole. Ids may be null or repeated.
    """
    spans = repeated_spans(docs, text_col, length)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), body(text_col).alias("body"), _text_key(text_col).alias("key"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            kept, removed = [], []
            for text, found in zip(batch["body"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                gone = merged_spans((s["start"], s["end"]) for s in found or [])
                edges = [0, *(e for s in gone for e in s), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "end": b} for a, b in gone])
            sizes = pa.array([len(t) for t in batch["body"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], sizes, pa.array(removed, span), pa.array(kept, pa.binary())], [id_col, "n_bytes", "spans", "kept"])

    joined = rows.join(spans, "key", "left").select("id", "body", "spans")
    return joined.mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
