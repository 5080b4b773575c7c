"""Small daily summaries of the votes, from which any date range is answered without reading votes again."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.facts import fact_counts
from tallyspark.plans.storage import cut_lineage
from tallyspark.sources.tables import PollTables

# Lengths in days of the ranges that the dashboard offers; each ends on the latest day with a fact.
RANGE_DAYS = (7, 30, 365)


def daily_summaries(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per school and day: facts, rounds, how many rounds had each size, and a sketch of the classes that voted.

    A round is what one session got on one day. Sizes are counted first, so a
    day's summary has one entry per size, however many rounds there were.
    """
    rounds = fact_counts(votes.where(F.col("voted_at").isNotNull()), sessions, classes, by={"date": F.to_date("voted_at")})
    sizes = rounds.groupBy("school_id", "date", F.col("all_votes").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("class_id").alias("voters")
    )
    return sizes.groupBy("school_id", "date").agg(
        F.sum(F.col("size") * F.col("n")).alias("votes"),
        F.sum("n").alias("rounds"),
        F.collect_list(F.struct("size", "n")).alias("sizes"),
        F.hll_union_agg("voters").alias("voters"),
    )


def _size_at(share: float) -> Column:
    """The smallest size with at least ``share`` of the rounds at or below it."""
    step = lambda seen, size: F.struct(seen.alias("seen"), size.alias("size"))
    return F.aggregate(
        F.array_sort("all_sizes"),
        step(F.lit(0).cast("bigint"), F.lit(None).cast("bigint")),
        lambda acc, s: F.when(acc["seen"] >= F.col("rounds") * share, acc).otherwise(step(acc["seen"] + s["n"], s["size"])),
        lambda acc: acc["size"],
    )


def answer_ranges(summaries: DataFrame, ranges: Sequence[tuple[date, date]]) -> DataFrame:
    """Votes, rounds, voting classes and round sizes per school and date range (both ends included)."""
    asked = F.array(*[F.struct(F.lit(a).alias("start_date"), F.lit(b).alias("end_date")) for a, b in sorted(set(ranges))])
    asked = asked.cast("array<struct<start_date:date,end_date:date>>")
    within = F.explode(F.filter(asked, lambda r: F.col("date").between(r["start_date"], r["end_date"])))
    return (
        summaries.select("*", within.alias("range"))
        .groupBy("school_id", "range.start_date", "range.end_date")
        .agg(
            F.sum("votes").alias("votes"),
            F.sum("rounds").alias("rounds"),
            F.greatest(F.hll_sketch_estimate(F.hll_union_agg("voters")), F.lit(1)).cast("bigint").alias("classes_estimate"),
            F.flatten(F.collect_list("sizes")).alias("all_sizes"),
        )
        .select(
            "school_id", "start_date", "end_date", "votes", "rounds", "classes_estimate",
            _size_at(0.5).alias("p50"), _size_at(0.9).alias("p90"),
        )
    )


def range_sketches(
    spark: SparkSession, t: PollTables, out_dir: str, ranges: Sequence[tuple[date, date]] | None = None
) -> DataFrame:
    """Store the daily summaries in ``out_dir`` and answer date ranges from them alone."""
    stored = cut_lineage(spark, daily_summaries(t.votes, t.sessions, t.classes), f"{out_dir}/daily_summaries")
    if ranges is None:
        last = stored.agg(F.max("date")).first()[0]
        ranges = [(last - timedelta(days=n - 1), last) for n in RANGE_DAYS] if last else []
    return answer_ranges(stored, ranges)
