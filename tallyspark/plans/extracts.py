"""Report data for others: each school's facts in a folder of its own, and daily results without small groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyspark.functions.exprs import known_total
from tallyspark.functions.labels import COUNT_COLUMNS
from tallyspark.operators.facts import fact_counts, vote_facts
from tallyspark.plans.storage import cut_lineage
from tallyspark.sources.tables import PollTables

FACTS = StructType(
    [
        StructField("school_id", StringType()),
        StructField("vote_id", LongType()),
        StructField("vote", StringType()),
        StructField("voted_at", TimestampNTZType()),
        StructField("phase", StringType()),
        StructField("session_start", TimestampNTZType()),
        StructField("class_name", StringType()),
        StructField("class_id", LongType()),
        StructField("session_id", LongType()),
        StructField("date", DateType()),
        StructField("hour", IntegerType()),
    ]
)


def write_school_extracts(tables: PollTables, out_dir: str) -> None:
    """Write every fact once, under ``school_id=<id>``, to a new folder.

    A run covers all schools, so its folder replaces the last one as a whole
    and holds no school that has lost its facts. Rebalancing by school splits
    a large school over several tasks and packs small schools together.
    """
    facts = vote_facts(tables.votes, tables.sessions, tables.classes)
    (
        facts.hint("rebalance", "school_id")
        .write.mode("errorifexists")
        .partitionBy("school_id")
        .parquet(out_dir)
    )


def read_school_extract(spark: SparkSession, out_dir: str, school_id: str | None = None) -> DataFrame:
    """Read extracts with the declared schema (``0017`` stays text); one school if given.

    A school filter prunes to that school's folder.
    """
    df = spark.read.schema(FACTS).parquet(out_dir)
    if school_id is not None:
        df = df.where(F.col("school_id") == F.lit(school_id))
    return df


def publish_school_extracts(spark: SparkSession, tables: PollTables, out_dir: str) -> DataFrame:
    """Write the extracts, read them back, and count the facts per school."""
    write_school_extracts(tables, out_dir)
    return (
        read_school_extract(spark, out_dir)
        .groupBy("school_id")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )


def open_data(tables: PollTables, min_votes: int = 10) -> DataFrame:
    """Per school, day and class name: label counts, with no row of fewer than ``min_votes`` votes.

    Classes below that are counted together, with NULL as their name. If they
    are still too few, the smallest other class of the day joins them, so that
    no count can be found by subtraction; without one they are left out.
    Votes without a time or with another label are not counted.
    """
    day = ["school_id", "date"]
    groups = (
        fact_counts(tables.votes, tables.sessions, tables.classes, {"date": F.to_date("voted_at")})
        .where(F.col("date").isNotNull())
        .groupBy(*day, "class_name")
        .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
        .withColumn("total_votes", known_total())
        .where(F.col("total_votes") > 0)
    )
    small = F.col("total_votes") < min_votes
    # Every other class has enough votes by itself, so one of them is always enough.
    days = groups.groupBy(*day).agg(
        F.sum(F.when(small, F.col("total_votes"))).alias("small_votes"),
        F.min(F.when(~small, F.struct("total_votes", "class_name"))).alias("smallest"),
    )
    joins = (F.col("small_votes") < min_votes) & F.col("class_name").eqNullSafe(F.col("smallest.class_name"))
    return (
        groups.join(days, day)
        .withColumn("together", small | F.coalesce(joins, F.lit(False)))
        .withColumn("class_name", F.when(~F.col("together"), F.col("class_name")))
        .groupBy(*day, "class_name", "together")
        .agg(F.count(F.lit(1)).alias("classes"), *[F.sum(c).alias(c) for c in [*COUNT_COLUMNS, "total_votes"]])
        .where(F.col("total_votes") >= min_votes)
        .drop("together")
    )


def publish_open_data(spark: SparkSession, tables: PollTables, out_dir: str) -> DataFrame:
    """Write the open data to a new folder that holds nothing else; return it as written."""
    return cut_lineage(spark, open_data(tables), out_dir)
