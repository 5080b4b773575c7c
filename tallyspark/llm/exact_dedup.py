"""Exact duplicates by content sort.

Texts are range-partitioned by sampled splitters and sorted, so equal texts
lie next to each other; neighbours are compared in full. Splitters are the
first bytes, a 64-bit hash and the id, not whole texts: they stay small, and a
text that makes up a third of all rows is spread over many partitions. Groups
that reach a partition's edge are joined up afterwards from their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import body, numbered, without_rows
from tallyspark.plans.storage import cut_lineage, run_folder

#: Leading bytes of a text that order the splitters.
HEAD_BYTES = 16


def _mark_runs(largest: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Groups equal neighbours of a sorted partition: one output row per input row."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = key = text = None
        runs: list[tuple[list, str]] = []  # runs of the current sort key, not yet written
        names = ["id", "text_sha256", "keep_id", "group_size", "picked", "edge"]

        def flush(into: list[list], edge: bool) -> None:
            for ids, digest in runs:
                # Equal texts are in order of their ids, nulls first.
                at = len(ids) - 1 if largest else min(ids.count(None), len(ids) - 1)
                keep = ids[at]
                into[0] += ids
                into[1] += [digest] * len(ids)
                into[2] += [keep] * len(ids)
                into[3] += [len(ids)] * len(ids)
                into[4] += [i == at for i in range(len(ids))]
                into[5] += [edge] * len(ids)
            runs.clear()

        def batch_of(into: list[list]) -> pa.RecordBatch:
            types = [id_type, pa.string(), id_type, pa.int64(), pa.bool_(), pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(into, types, strict=True)], names)

        for batch in batches:
            id_type = batch.column(0).type
            out: list[list] = [[] for _ in names]
            for i, head, hashed, this in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (head, hashed) != key:
                    flush(out, key == first)
                    key, text = (head, hashed), None
                    first = first or key
                if this != text:
                    text = this
                    runs.append(([], hashlib.sha256(this).hexdigest()))
                runs[-1][0].append(i)
            yield batch_of(out)
        if runs:
            out = [[] for _ in names]
            flush(out, True)
            yield batch_of(out)

    return mark


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Per row: its id, the id its group keeps, the group's size, whether the row stays, the text's SHA-256.

    Rows are equal when their texts are, after ``normalise`` (default: no
    change). ``keep`` is ``"smallest"`` or ``"largest"`` id. A null text counts
    as empty; a null id is kept only in a group without other ids; of rows that
    share text and id, one stays. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    largest = keep == "largest"
    text = F.coalesce(F.col(text_col), F.lit(""))
    text = normalise(text) if normalise else text
    id_type = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("id"), body(text).alias("body")).select(
        "id", F.substring("body", 1, HEAD_BYTES).alias("head"), F.xxhash64("body").alias("hash"), "body"
    )
    ordered = keyed.repartitionByRange("head", "hash", "id").sortWithinPartitions("head", "hash", "body", "id")
    marked = ordered.mapInArrow(
        _mark_runs(largest),
        f"id {id_type}, text_sha256 string, keep_id {id_type}, group_size long, picked boolean, edge boolean",
    )
    marked = cut_lineage(docs.sparkSession, marked, run_folder(docs.sparkSession, "exact_duplicates"))
    # A partition has two edge keys at most, so this table is small at any input size.
    across = marked.filter("edge").groupBy("text_sha256").agg(
        (F.max if largest else F.min)("id").alias("all_keep"), F.count(F.lit(1)).alias("all_size")
    )
    joined = marked.join(F.broadcast(across), "text_sha256", "left")
    keep_id = F.when(F.col("all_size").isNull(), F.col("keep_id")).otherwise(F.col("all_keep"))
    return joined.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("picked") & F.col("id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row left of each group of equal texts.

    That is the row with the smallest or largest id. A row without id stays
    only if its group has no ids, and of rows that share text and id one stays.
    """
    stored, row = numbered(docs, "exact_duplicates_rows")
    last_choice = F.col(id_col).isNotNull() if keep == "largest" else F.col(id_col).isNull()
    place = F.struct(last_choice.alias("choice"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    groups = exact_duplicates(stored.select(place.alias("place"), F.col(text_col).alias("text")), "place", "text", keep)
    return without_rows(stored, row, groups.filter(~F.col("kept")).select("place.row"))
