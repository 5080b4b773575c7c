"""Near-duplicates by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in at most two bits are linked. Of six blocks of bits,
two such fingerprints agree on at least four, so each fingerprint is sent to
the fifteen choices of four blocks and meets all its partners there. The bits
outside a choice number 22 at most, which bounds a group to four million
fingerprints however many documents are alike. Within a group the fingerprints
are kept in Gray order under a tree whose upper nodes hold the bits that all
fingerprints below share; a search adds up differences down the tree and
leaves whole groups aside once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected
from tallyspark.llm.rows import body, map_rows, numbered, without_rows
from tallyspark.plans.storage import cut_lineage, run_folder

HASH_SEED = 42
MAX_BITS = 2
#: First bit and length of the six blocks of a fingerprint.
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
#: Children of a node of the index.
FAN = 16
#: Fingerprints searched at a time, which bounds a search's memory.
SEARCH_ROWS = 4096
_LANES = np.uint64(0x0101010101010101)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set in over half of ``hashes`` (64-bit, unsigned)."""
    rows = -(-len(hashes) // 255)
    padded = np.zeros(rows * 255, np.uint64)
    padded[: len(hashes)] = hashes
    found = 0
    for shift in range(8):
        # Each byte of a lane counts one bit over 255 rows, which fits a byte.
        lanes = ((padded >> np.uint64(shift)) & _LANES).reshape(rows, 255).sum(axis=1)
        counts = lanes.view(np.uint8).reshape(rows, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(counts * 2 > len(hashes)):
            found |= 1 << (8 * int(byte) + shift)
    return found


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return hashed(joined, HASH_SEED)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-shingle_words] + 1).tolist()]
    pieces = zip(starts, ends[shingle_words - 1 :].tolist(), strict=True)
    return majority_bits(np.array([hashed(joined[a:b], HASH_SEED) for a, b in pieces], np.uint64))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Each row's id and fingerprint, as a signed 64-bit number named ``fp``."""

    def row(text: bytes) -> tuple[int]:
        value = fingerprint(text, shingle_words)
        return (value - (1 << 64) if value >> 63 else value,)

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(F.col(id_col).alias("id"), body(text_col)), row, f"id {kind}, fp long", ["fp"], [pa.int64()])


def gray_rank(fp: Column) -> Column:
    """Position of a bit pattern in the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp


class GrayTree:
    """Fingerprints in Gray order under nodes that hold their shared bits."""

    def __init__(self, fps: np.ndarray) -> None:
        values, masks = fps, np.full(len(fps), _ALL)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # from the top: bits and the mask they count under
        while len(values) > FAN:
            starts = np.arange(0, len(values), FAN)
            ones = np.bitwise_and.reduceat(values, starts)
            shared = np.bitwise_and.reduceat(masks, starts) & ~(ones ^ np.bitwise_or.reduceat(values, starts))
            own = masks & ~np.repeat(shared, FAN)[: len(masks)]
            self.levels.insert(0, (values, own))
            values, masks = ones & shared, shared
        self.levels.insert(0, (values, masks))

    def within(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, fingerprint), as positions, that differ in at most ``most`` bits."""
        top = len(self.levels[0][0])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        differ = np.zeros(len(query), np.uint8)
        for depth, (values, masks) in enumerate(self.levels):
            if depth:
                query, differ = np.repeat(query, FAN), np.repeat(differ, FAN)
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                there = node < len(values)
                query, node, differ = query[there], node[there], differ[there]
            differ = differ + np.bitwise_count((queries[query] ^ values[node]) & masks[node])
            near = differ <= most
            query, node, differ = query[near], node[near], differ[near]
        return query, node


def group_links(fps: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all links within the group do, one per fingerprint at most."""
    tree, label = GrayTree(fps), np.arange(len(fps))
    for start in range(0, len(fps), SEARCH_ROWS):
        query, other = tree.within(fps[start : start + SEARCH_ROWS], most)
        query, other = query + start, other.astype(np.int64)
        while True:
            # Each pass lowers the labels of linked fingerprints to the smaller one, through their roots.
            a, b = label[query], label[other]
            apart = a != b
            if not apart.any():
                break
            low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(label, high, low)
            while (label != label[label]).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(fps)))
    return fps[linked], fps[label[linked]]


def _find_links(most: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_key, rest = np.empty((0, 2), np.int64), np.empty(0, np.uint64)

        def links(key: np.ndarray, fps: np.ndarray, last: bool) -> tuple[pa.RecordBatch, int]:
            new = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            starts = np.concatenate([[0], new]) if len(key) else new
            ends = np.append(new, len(key)) if len(key) else new
            done = len(starts) if last else len(starts) - 1  # the last group may go on in the next batch
            several = np.flatnonzero(ends[:done] - starts[:done] > 1)
            found = [group_links(fps[starts[g] : ends[g]], most) for g in several]
            a = np.concatenate([x for x, _ in found]) if found else rest[:0]
            b = np.concatenate([x for _, x in found]) if found else rest[:0]
            arrays = [pa.array(x.view(np.int64)) for x in (a, b)]
            return pa.RecordBatch.from_arrays(arrays, ["a", "b"]), int(starts[done]) if done < len(starts) else len(key)

        for batch in batches:
            key = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1)], axis=1)
            fps = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            key, fps = np.concatenate([rest_key, key]), np.concatenate([rest, fps])
            if not len(key):
                continue
            out, upto = links(key, fps, False)
            rest_key, rest = key[upto:], fps[upto:]
            yield out
        if len(rest):
            yield links(rest_key, rest, True)[0]

    return run


def near_links(distinct: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp`` that connect all those within ``most`` (0 to 2) bits."""
    if not 0 <= most <= 2:
        raise ValueError("the blocks serve distances of 0 to 2 bits")
    choices = []
    for number, blocks in enumerate(combinations(BLOCKS, 4)):
        mask = sum(((1 << size) - 1) << start for start, size in blocks)
        mask -= (1 << 64) if mask >> 63 else 0
        choices.append(F.struct(F.lit(number).alias("choice"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bits")))
    keyed = distinct.select("fp", F.explode(F.array(*choices)).alias("k")).select("k.choice", "k.bits", "fp")
    placed = keyed.repartition("choice", "bits").sortWithinPartitions("choice", "bits", gray_rank(F.col("fp")))
    return placed.mapInArrow(_find_links(most), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, most_bits: int = MAX_BITS
) -> DataFrame:
    """Per row: its id, fingerprint (16 hex digits) and component, the smallest id reachable over links.

    Rows with equal fingerprints are linked too, texts without words (null or
    blank) among them: their fingerprint is zero. Null ids never name a
    component unless it has no other.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    marked = cut_lineage(spark, fingerprints(docs, id_col, text_col, shingle_words), f"{folder}/fingerprints")
    distinct = cut_lineage(spark, marked.groupBy("fp").agg(F.min("id").alias("first_id")), f"{folder}/distinct")
    roots = connected(near_links(distinct, most_bits), f"{folder}/links").toDF("fp", "root")
    named = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = named.join(smallest, "root").select("fp", "component_id")
    return marked.join(components, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, most_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row left of each component, the one with the smallest id.

    A row without id stays only if its component has no ids, and of a
    component's rows that share the smallest id one stays.
    """
    spark = docs.sparkSession
    stored, row = numbered(docs, "near_duplicates_rows")
    place = F.struct(F.col(id_col).isNull().alias("choice"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    placed = stored.select(place.alias("place"), F.col(text_col).alias("text"))
    found = near_duplicates(placed, "place", "text", shingle_words, most_bits)
    dropped = found.filter(F.col("place.row") != F.col("component_id.row")).select("place.row")
    return without_rows(stored, row, cut_lineage(spark, dropped, run_folder(spark, "near_duplicates_dropped")))
