"""Loading the tables from the shared relational database over JDBC.

The database keeps one set of tables for all schools, with a ``school_id``
column on classes, sessions and session_logs. Votes carry no tenant; they
take the one of their session. Reads are split into ranges of the table's
id so that many executors read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.stored_columns import to_declared


def read_shared_db(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    id_bounds: tuple[int, int],
    partitions: int,
) -> DataFrame:
    """Read one stored table in ``partitions`` id ranges.

    ``id_bounds`` (lowest and highest id) only decide the split points;
    rows outside them are still read by the first and last range.
    """
    low, high = id_bounds
    raw = spark.read.jdbc(
        url=url,
        table=table,
        column="id",
        lowerBound=low,
        upperBound=max(high, low + 1),
        numPartitions=max(1, partitions),
        properties=properties,
    )
    return to_declared(raw, table)


def tenant_votes(votes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Give each vote the tenant of its session.

    Stored session ids are unique in the shared database, so the session id
    alone finds the tenant. Votes whose session is unknown keep a NULL tenant
    and are set aside by conforming.
    """
    tenants = sessions.select("session_id", F.col("school_id").alias("_tenant")).dropDuplicates(["session_id"])
    return (
        votes.drop("school_id")
        .join(tenants, "session_id", "left")
        .withColumnRenamed("_tenant", "school_id")
        .select("school_id", "vote_id", "session_id", "vote", "voted_at")
    )


def load_shared_database(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    id_bounds: dict[str, tuple[int, int]],
    partitions: int,
) -> dict[str, DataFrame]:
    """The four tables with declared types; votes get their session's tenant."""
    tables = {
        name: read_shared_db(spark, url, name, properties, id_bounds[name], partitions)
        for name in ("classes", "sessions", "votes", "session_logs")
    }
    tables["votes"] = tenant_votes(tables["votes"], tables["sessions"])
    return tables
