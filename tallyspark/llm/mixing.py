"""Mixing sources to target weights.

Each source's documents form one stream of words, cut into blocks of fixed
length. The mix is a row of slots, dealt to output shards; a pseudorandom
permutation of all slots decides which source a slot serves, so the source
counts of a shard are a multinomial draw given that the whole mix meets its
targets. Within a source, another permutation maps its slots to its blocks,
all of them once before any is used again. Slots and blocks are joined by
index. Nothing depends on the order or number of tasks, so reruns agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.rows import body, map_rows, numbered
from tallyspark.plans.storage import cut_lineage, run_folder

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
BLOCK_WORDS = 1024
SHARD_SLOTS = 4096
#: Documents of a source whose places are counted together.
STRETCH_DOCS = 5_000
SEED = 11


def target_words(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take per source: ``share`` of all, by weight, at most ``most`` times a source's own.

    Weights go to the sources in order of code points, null last, repeating.
    What a full source leaves is shared by weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, found = share * sum(sizes.values()), set(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in order if s in open_sources)
        full = [s for s in order if s in open_sources and weight[s] * unit > most * sizes[s]]
        if not full:
            return found | {s: weight[s] * unit for s in open_sources}
        for s in full:
            found[s] = most * sizes[s]
            left -= found[s]
            open_sources.remove(s)
        left = max(left, 0.0)
    return found


def permuted(index: np.ndarray, size: int, seed: int, back: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size - 1``, or its inverse: a Feistel network, walked until it lands inside."""
    half = max((max(size - 1, 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng([SEED, seed]).integers(1, 1 << 62, 4).astype(np.uint64)

    def once(value: np.ndarray) -> np.ndarray:
        left, right = value >> np.uint64(half), value & mask
        for key in keys[::-1] if back else keys:
            if back:
                left, right = right ^ mixed(left, key), left
            else:
                left, right = right, left ^ mixed(right, key)
        return left << np.uint64(half) | right

    def mixed(value: np.ndarray, key: np.uint64) -> np.ndarray:
        value = (value + key) * np.uint64(0x9E3779B97F4A7C15)
        value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return value >> np.uint64(20) & mask

    out = once(index.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


@dataclass(frozen=True)
class Source:
    """A source's place in the mix: its words, target, blocks, slots, and the words its last slot takes."""

    name: str | None
    size: int
    target: float
    blocks: int
    slots: int
    last_words: int


def plan_source(name: str | None, size: int, target: float, number: int, block_words: int = BLOCK_WORDS) -> Source:
    """How many slots meet the target to the word. Whole passes over the source come first, then part of one."""
    blocks, wanted = -(-size // block_words), round(target)
    if not size or not wanted:
        return Source(name, size, target, blocks, 0, 0)
    passes, rest = divmod(wanted, size)
    if not rest:
        passes, rest = passes - 1, size
    # One block is short, unless the size is a multiple; count it as such if its turn comes in the last pass.
    short = size - (blocks - 1) * block_words
    turn = int(permuted(np.array([blocks - 1]), blocks, number, back=True)[0])
    slots = -(-rest // block_words)
    if turn < slots - 1 or turn == slots - 1 and rest - (slots - 1) * block_words > short:
        slots = -(-(rest + block_words - short) // block_words)
        last = rest - ((slots - 2) * block_words + short) if turn < slots - 1 else rest - (slots - 1) * block_words
    else:
        last = rest - (slots - 1) * block_words
    return Source(name, size, target, blocks, passes * blocks + slots, last)


def slots(spark, sources: list[Source], shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """All slots of the mix: shard, slot, source number, block, and the words taken (null: the whole block)."""
    ends = np.cumsum([s.slots for s in sources])
    total = int(ends[-1]) if len(ends) else 0
    last = np.array([s.last_words for s in sources])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            place = permuted(slot, total, len(sources) + 1)
            number = np.searchsorted(ends, place, side="right")
            own = place - np.concatenate([[0], ends])[number]
            block, words = np.zeros(len(slot), np.int64), last[number]
            for n in np.unique(number).tolist():
                mine = number == n
                block[mine] = permuted(own[mine] % sources[n].blocks, sources[n].blocks, n)
            part = own == np.array([s.slots - 1 for s in sources])[number]
            arrays = [pa.array(slot // shard_slots), pa.array(slot), pa.array(number.astype(np.int32)), pa.array(block), pa.array(words, mask=~part)]
            yield pa.RecordBatch.from_arrays(arrays, ["shard", "slot", "number", "block", "words"])

    return spark.range(total).mapInArrow(run, "shard long, slot long, number int, block long, words long")


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS, block_words: int = BLOCK_WORDS,
    row_col: str | None = None,
) -> DataFrame:
    """Per row: its id, size, source_size, target (both of its source), taken, and ``ranges``.

    Sizes are counts of words between ASCII white space; a null text has none.
    ``ranges`` lists the stretches of the row's words that the mix takes: the
    output shard and slot that hold them, first, end (not included). No row's
    words are taken more than ``most`` times, rounded up. Rows that share an id are placed one after the other;
    ``row_col``, a number that tells them apart, is returned as ``row`` if
    given. The sources, of which a weighted mix has few, are planned on the driver.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    folder = run_folder(spark, "mix")
    sized = map_rows(
        docs.select(
            F.struct(
                F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
            ).alias("doc"),
            body(text_col),
        ),
        lambda text: (len(text.split()),), f"doc struct<id:{kind},source:string,row:long>, size long", ["size"], [pa.int64()],
    ).select("doc.id", "doc.source", "doc.row", "size")
    sized = cut_lineage(spark, sized, f"{folder}/sizes")
    found = sized.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()
    sizes = {s: n for s, n, _ in found}
    targets = target_words(sizes, weights, share, most)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    sources = [plan_source(s, sizes[s], targets[s], n, block_words) for n, s in enumerate(order)]
    stretches = -(-max([n for _, _, n in found], default=1) // STRETCH_DOCS)

    named = spark.createDataFrame([(n, s.name, s.size, float(s.target)) for n, s in enumerate(sources)], "number int, name string, source_size long, target double")
    rows = sized.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    rows = rows.withColumn("stretch", F.pmod(F.xxhash64("id", "size"), F.lit(stretches)))
    # A source's stream is made of stretches; places are counted within each, then shifted.
    before = Window.partitionBy("number", "stretch").orderBy("id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    shift = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy("number", "stretch").agg(F.sum("size").alias("n")).select(
        "number", "stretch", F.coalesce(F.sum("n").over(shift), F.lit(0)).alias("shift")
    )
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))).join(shifts, ["number", "stretch"])
    placed = placed.select("row", "id", "size", "number", "source_size", "target", (F.col("start") + F.col("shift")).alias("start"))
    placed = cut_lineage(spark, placed, f"{folder}/places")

    size = F.lit(block_words)
    parts = placed.filter("size > 0").select(
        "row", "number", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("size") - 1) / size))).alias("block"),
    )
    # The part of a block that lies in the row, in the row's words; a source's last slot may take the block in part.
    first = F.greatest(F.col("block") * size - F.col("start"), F.lit(0))
    end = F.least(F.col("block") * size + F.coalesce("words", size) - F.col("start"), F.col("size"))
    piece = F.struct("shard", "slot", first.cast("long").alias("first"), end.cast("long").alias("end"))
    pieces = parts.join(slots(spark, sources), ["number", "block"]).select("row", piece.alias("piece")).filter("piece.end > piece.first")
    taken = pieces.groupBy("row").agg(F.array_sort(F.collect_list("piece")).alias("ranges"))
    none = F.array().cast("array<struct<shard:long,slot:long,first:long,end:long>>")
    return placed.join(taken, "row", "left").withColumn("ranges", F.coalesce("ranges", none)).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"]).alias("taken"), "ranges",
        *(["row"] if row_col else []),
    )


def stretch_texts(text: str, stretches: list[tuple[int, int]]) -> list[str]:
    """The text of each stretch of words (first, end); one that covers all words is the text as it is."""
    words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    return [text if (first, end) == (0, len(words)) else text[words[first][0] : words[end - 1][1]] for first, end in stretches]


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", place_col: str | None = None, **options
) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each stretch of a document that a block of the mix holds.

    A document that ends in the next block gives a row in each. ``place_col``
    adds the stretch's shard, slot, first word and end under that name, and
    sorts the rows: those of one output shard then lie in one partition, slot
    after slot, and the texts of a slot are its block. That shuffles the texts
    once more, so it is left out unless asked for.
    """
    stored, row = numbered(docs, "mix_rows")
    found = mix(stored, id_col, text_col, source_col, row_col=row, **options).select(F.col("row").alias(row), "ranges").filter(F.size("ranges") > 0)

    @F.pandas_udf("array<string>")
    def cut(texts, ranges):
        import pandas as pd

        return pd.Series([stretch_texts(t or "", [(r["first"], r["end"]) for r in rs]) for t, rs in zip(texts, ranges, strict=True)])

    others = F.struct(F.lit(0).alias(row), *[stored[c] for c in docs.columns if c != text_col])
    parts = stored.join(found, row).select(others.alias("doc"), found["ranges"].alias("place"), cut(stored[text_col], found["ranges"]).alias("text"))
    parts = parts.select("doc", F.explode(F.arrays_zip("place", "text")).alias("part")).select("doc", "part.place", "part.text")
    if place_col:
        parts = parts.repartition("place.shard").sortWithinPartitions("place.shard", "place.slot", "place.first")
    columns = [(F.col("text") if c == text_col else F.col("doc").getField(c)).alias(c) for c in docs.columns]
    return parts.select(*columns, *([F.col("place").alias(place_col)] if place_col else []))
