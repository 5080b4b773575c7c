"""Consolidating per-school database files into shared tables.

A school's data may arrive as one SQLite file named ``stimmung_<school>.db``.
Spark lists and reads the files as binary records, one task per file, and a
small Arrow-batched helper decodes each file's table on the executor; the
tenant comes from the file name. Ids are counted per file, so every key
becomes ``(school_id, id)``.
"""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.stored_columns import to_declared

FILE_PATTERN = "stimmung_*.db"
_TENANT = re.compile(r"stimmung_(.+)\.db$")

# Stored columns of each table in the per-school files.
STORED_COLUMNS = {
    "classes": ["id", "name", "created_at"],
    "sessions": ["id", "class_id", "phase", "started_at", "ended_at", "is_discarded"],
    "votes": ["id", "session_id", "vote", "voted_at"],
    "session_logs": ["id", "timestamp", "phase", "gut_count", "mittel_count", "schlecht_count"],
}


def tenant_from_path(path: str) -> str | None:
    """``.../stimmung_gs-a.db`` -> ``gs-a``; the id is taken as written, never folded."""
    m = _TENANT.search(path)
    return m.group(1) if m else None


def _decode(table: str):
    columns = STORED_COLUMNS[table]
    schema = pa.schema([("school_id", pa.string())] + [(c, pa.string()) for c in columns])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                con = sqlite3.connect(":memory:")
                try:
                    con.deserialize(content)
                    present = {r[1] for r in con.execute(f"PRAGMA table_info({table})")}
                    if not present:
                        continue
                    select = ", ".join(
                        f"CAST({c} AS TEXT)" if c in present else "NULL" for c in columns
                    )
                    rows = con.execute(f"SELECT {select} FROM {table}").fetchall()
                finally:
                    con.close()
                school = tenant_from_path(path)
                data = [[school] * len(rows)] + [list(col) for col in zip(*rows)] if rows else [[] for _ in schema]
                yield pa.RecordBatch.from_arrays([pa.array(col, pa.string()) for col in data], schema=schema)

    return decode, schema


def read_school_files(
    spark: SparkSession, folder: str, table: str, now: datetime | None = None
) -> DataFrame:
    """One table from every ``stimmung_<school>.db`` file under ``folder``, in the declared schema.

    ``now`` fills time columns a file's table lacks (see ``to_declared``).
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", FILE_PATTERN)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    decode, schema = _decode(table)
    spark_schema = ", ".join(f"{f.name} string" for f in schema)
    raw = files.mapInArrow(decode, spark_schema)
    return to_declared(raw, table, now).where(F.col("school_id").isNotNull())


def load_school_files(spark: SparkSession, folder: str, now: datetime | None = None) -> dict[str, DataFrame]:
    """The four core tables consolidated from all per-school files."""
    return {t: read_school_files(spark, folder, t, now) for t in STORED_COLUMNS}
