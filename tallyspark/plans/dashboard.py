"""Nightly dashboard refresh: every school's figures in one run, written as tables.

Votes, the largest table, are read once: they are counted per (school,
session, day, label), written to the run folder (which also cuts the
lineage), and every output is derived from that much smaller copy. Joined
to the fact sessions it gives the report counts; summed per session it
gives the closed-session history. KPIs are read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.exprs import is_closed, known_total, share_or_zero, summed_counts
from tallyspark.functions.labels import COUNT_COLUMNS, VOTE_LABELS
from tallyspark.operators.facts import CLASS_KEY, SESSION_KEY, fact_sessions
from tallyspark.operators.reports import legacy_school_counts, legacy_summary
from tallyspark.plans.storage import cut_lineage, write_table
from tallyspark.sources.tables import PollTables


def _label_sums(df: DataFrame) -> list:
    return [
        F.coalesce(F.sum(F.when(F.col("vote") == F.lit(lbl), F.col("all_votes"))), F.lit(0))
        .cast("bigint")
        .alias(c)
        for lbl, c in zip(VOTE_LABELS, COUNT_COLUMNS)
    ]


def kpis_from_counts(counts: DataFrame, sessions: DataFrame, session_logs: DataFrame) -> DataFrame:
    """KPIs per school from per-(session, day, label) fact counts plus legacy rows."""
    new = (
        counts.groupBy("school_id")
        .agg(*_label_sums(counts))
        .withColumn("legacy_rows", F.lit(0).cast("bigint"))
    )
    totals = (
        new.unionByName(legacy_school_counts(session_logs))
        .groupBy("school_id")
        .agg(*summed_counts([*COUNT_COLUMNS, "legacy_rows"]))
        .withColumn("total_votes", known_total())
    )
    closed = sessions.where(is_closed()).groupBy("school_id").agg(F.count(F.lit(1)).alias("closed"))
    return totals.join(closed, "school_id", "left").select(
        "school_id",
        *COUNT_COLUMNS,
        "total_votes",
        share_or_zero("gut_count", "total_votes").alias("pct_gut"),
        share_or_zero("schlecht_count", "total_votes").alias("pct_schlecht"),
        (F.coalesce("closed", F.lit(0)) + F.col("legacy_rows")).alias("session_count"),
    )


def dashboard_refresh(spark: SparkSession, tables: PollTables, out_dir: str) -> DataFrame:
    """Write KPIs, daily, phase and class counts, closed-session history and legacy summary.

    Returns the KPI table as written.
    """
    by_day_label = (
        tables.votes.where(F.col("session_id").isNotNull())
        .groupBy("school_id", "session_id", F.to_date("voted_at").alias("date"), "vote")
        .agg(F.count(F.lit(1)).alias("all_votes"))
    )
    by_day_label = cut_lineage(spark, by_day_label, f"{out_dir}/_votes_by_day_label")
    counts = by_day_label.join(
        fact_sessions(tables.sessions, tables.classes), SESSION_KEY, "inner"
    ).select("school_id", "session_id", "date", "vote", "all_votes", "phase", "class_name")
    # Joined once; every report below reads this copy.
    counts = cut_lineage(spark, counts, f"{out_dir}/_fact_counts")

    def count_table(*keys: str, where=None) -> DataFrame:
        src = counts.where(where) if where is not None else counts
        return src.groupBy("school_id", *keys).agg(F.sum("all_votes").alias("vote_count"))

    write_table(count_table("date", "vote", where=F.col("date").isNotNull()), f"{out_dir}/daily_counts")
    write_table(count_table("phase", "vote"), f"{out_dir}/phase_counts")
    write_table(count_table("class_name", "vote"), f"{out_dir}/class_counts")
    write_table(session_history(by_day_label, tables.sessions, tables.classes), f"{out_dir}/session_history")
    write_table(legacy_summary(tables.session_logs), f"{out_dir}/legacy_summary")
    kpis = kpis_from_counts(counts, tables.sessions, tables.session_logs)
    write_table(kpis, f"{out_dir}/kpis")
    return spark.read.schema(kpis.schema).parquet(f"{out_dir}/kpis")


def session_history(by_day_label: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Closed sessions with class name and counts, from per-(session, day, label) vote counts."""
    per_session = by_day_label.groupBy(*SESSION_KEY).agg(
        *_label_sums(by_day_label), F.sum("all_votes").cast("bigint").alias("total_votes")
    )
    closed = sessions.where(is_closed()).select(
        "school_id", "session_id", "class_id", "phase", "started_at", "ended_at"
    )
    return (
        closed.join(classes.select("school_id", "class_id", "class_name"), CLASS_KEY, "left")
        .join(per_session, SESSION_KEY, "left")
        .fillna(0, subset=[*COUNT_COLUMNS, "total_votes"])
        .select(
            "school_id",
            "session_id",
            "phase",
            "started_at",
            "ended_at",
            F.to_date("started_at").alias("date"),
            "class_name",
            *COUNT_COLUMNS,
            "total_votes",
        )
    )
