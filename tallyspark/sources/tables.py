"""Reading the poll tables from Parquet with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_or_empty(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``path`` with its declared schema; a missing path reads as empty."""
    schema = TABLES[name]
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        # The filter tells the optimizer that there are no rows, so joins with them need no shuffle.
        return spark.createDataFrame([], schema).where(F.lit(False))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; a missing table reads as empty.

    The schema is never inferred, so a tenant id such as ``0017`` stays text
    and a column missing from a file reads as NULL.
    """
    return read_or_empty(spark, table_path(data_dir, name), name)


def stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str] | None:
    """The columns that a table's files really have; None if there is no table."""
    try:
        return spark.read.parquet(table_path(data_dir, name)).columns
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


@dataclass(frozen=True)
class PollTables:
    """The four stored tables that every report reads."""

    classes: DataFrame
    sessions: DataFrame
    votes: DataFrame
    session_logs: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> PollTables:
    return PollTables(
        classes=read_table(spark, data_dir, "classes"),
        sessions=read_table(spark, data_dir, "sessions"),
        votes=read_table(spark, data_dir, "votes"),
        session_logs=read_table(spark, data_dir, "session_logs"),
    )
