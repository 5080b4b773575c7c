"""Where jobs write, and how they publish tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor must reach it, so a machine-local
temporary folder is never used). Each run takes a fresh sub-folder, and a
table is published by writing it to a new location, never by rewriting the
files it was read from: Parquet has no transactions.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.schemas import TABLES


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    try:
        root = spark.sparkContext.getCheckpointDir()
    except (AttributeError, NotImplementedError):
        # Sessions without a SparkContext (Spark Connect) only have the setting.
        root = None
    root = root or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder "
            "that every executor can reach"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which ``job`` keeps its state for one data folder, the same in every application.

    Spark adds a random sub-folder to the checkpoint folder of each
    application, so the state lies beside those.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark).rpartition("/")[0]
    place = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/jobs/{job}/{place}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table to a new ``path``; an existing folder is never replaced.

    Spark's commit protocol discards the output of failed task attempts, so
    a lost executor leaves no partial files behind.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, table: str | None = None, schema=None) -> DataFrame:
    """Read a table written by :func:`write_table`, with its declared schema when known."""
    reader = spark.read
    if schema is None and table is not None:
        schema = TABLES[table]
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def cut_lineage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` at ``path`` and continue from the written copy.

    Used where a result feeds several outputs, so it is computed once and a
    lost executor does not recompute the whole lineage.
    """
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
