"""Small helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.storage import cut_lineage, run_folder

#: Rows up to which a list of row numbers is broadcast (16 MB of 64-bit numbers); beyond it, joins shuffle.
BROADCAST_ROWS = 2_000_000


def body(text: str | Column) -> Column:
    """A text's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def map_rows(df: DataFrame, row: Callable[..., tuple], schema: str, names: list[str], types: list[pa.DataType]) -> DataFrame:
    """Apply ``row`` to each row of ``df`` (its first column is carried over), in Arrow batches.

    ``row`` gets the second and later columns and returns the values of ``names``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [row(*values) for values in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)]
            columns = zip(*made, strict=True) if made else [[] for _ in names]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], [batch.schema.names[0], *names])

    return df.mapInArrow(run, schema)


def numbered(docs: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name.

    Ids may be null or repeated, these numbers are neither. The table is
    stored with them, so they stay the same however often it is read.
    """
    name = "_row"
    while name in map(str.lower, docs.columns):
        name = f"_{name}"
    spark = docs.sparkSession
    return cut_lineage(spark, docs.withColumn(name, F.monotonically_increasing_id()), run_folder(spark, job)), name


def without_rows(stored: DataFrame, row_col: str, dropped: DataFrame) -> DataFrame:
    """A :func:`numbered` table without the numbers in ``dropped`` (one column, cheap to count), and without its numbers.

    A list of at most BROADCAST_ROWS numbers is broadcast, so the texts are not shuffled.
    """
    gone = dropped.toDF(row_col)
    if gone.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        gone = F.broadcast(gone)
    return stored.join(gone, row_col, "left_anti").drop(row_col)
