"""Views over sessions and classes: what is open, what is closed, who owns what.

Vote counts are aggregated per session before they meet the session rows,
so each join sees one row per session.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exprs import is_closed, is_open, known_total, label_counts, whole_units
from tallyspark.functions.labels import COUNT_COLUMNS, UNKNOWN_CLASS
from tallyspark.operators.facts import CLASS_KEY, SESSION_KEY, session_vote_totals


def _zero_filled(df: DataFrame) -> DataFrame:
    return df.fillna(0, subset=[*COUNT_COLUMNS, "total_votes"])


def _class_names(classes: DataFrame) -> DataFrame:
    return classes.select("school_id", "class_id", "class_name")


def display_class_name() -> F.Column:
    """Class name for the live view: the unknown-class label when missing, NULL or empty."""
    return F.coalesce(F.nullif(F.col("class_name"), F.lit("")), F.lit(UNKNOWN_CLASS))


def active_sessions(sessions: DataFrame, classes: DataFrame, votes: DataFrame) -> DataFrame:
    """Open sessions with class name and vote counts, newest first when sorted.

    ``total_votes`` counts every vote row, so it can exceed the three known
    labels. Voteless sessions give zeros.
    """
    open_ = sessions.where(is_open()).select(
        "school_id", "session_id", "class_id", "phase", "started_at"
    )
    counts = session_vote_totals(votes)
    return _zero_filled(
        open_.join(_class_names(classes), CLASS_KEY, "left")
        .join(counts, SESSION_KEY, "left")
        .select(
            "school_id",
            "session_id",
            "phase",
            "started_at",
            display_class_name().alias("class_name"),
            *COUNT_COLUMNS,
            "total_votes",
        )
    )


def closed_sessions(sessions: DataFrame, classes: DataFrame, votes: DataFrame) -> DataFrame:
    """Closed sessions with class name (NULL if missing), date of start and vote counts.

    Votes cast after the end still count.
    """
    closed = sessions.where(is_closed()).select(
        "school_id", "session_id", "class_id", "phase", "started_at", "ended_at"
    )
    counts = session_vote_totals(votes)
    return _zero_filled(
        closed.join(_class_names(classes), CLASS_KEY, "left")
        .join(counts, SESSION_KEY, "left")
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


def active_session_count(sessions: DataFrame) -> DataFrame:
    """Open sessions per school present in sessions (0 if none)."""
    return sessions.groupBy("school_id").agg(
        F.count_if(is_open()).alias("open_sessions")
    )


def session_vote_counts(votes: DataFrame, requested: DataFrame) -> DataFrame:
    """Label counts and their sum for requested (school_id, session_id) pairs.

    Session state is ignored; an unknown pair or one without votes gives zeros.
    Repeated pairs count once.
    """
    pairs = requested.select(*SESSION_KEY).dropDuplicates()
    counts = (
        votes.join(pairs, SESSION_KEY, "left_semi")
        .groupBy(*SESSION_KEY)
        .agg(*label_counts())
    )
    return (
        pairs.join(counts, SESSION_KEY, "left")
        .fillna(0, subset=list(COUNT_COLUMNS))
        .withColumn("total_votes", known_total())
    )


def session_info(sessions: DataFrame, classes: DataFrame, requested: DataFrame) -> DataFrame:
    """Sessions in any state for requested pairs, with class name (NULL if missing)."""
    pairs = requested.select(*SESSION_KEY).dropDuplicates()
    return (
        sessions.join(pairs, SESSION_KEY, "left_semi")
        .join(_class_names(classes), CLASS_KEY, "left")
        .select("school_id", "session_id", "phase", "started_at", "class_name")
    )


def class_status(classes: DataFrame, sessions: DataFrame, votes: DataFrame) -> DataFrame:
    """Every class with whether an open session carries its name.

    Open sessions are matched to classes by name, not id, so classes sharing
    a name share the status. Per name the oldest open session wins: earliest
    start, a NULL start counting as oldest, then the smaller id.
    """
    open_named = (
        sessions.where(is_open())
        .select("school_id", "session_id", "class_id", "phase", "started_at")
        .join(_class_names(classes), CLASS_KEY, "left")
        .withColumn("name", display_class_name())
    )
    oldest_key = F.struct(
        F.col("started_at").isNotNull(), F.col("started_at"), F.col("session_id")
    )
    winners = open_named.groupBy("school_id", "name").agg(
        F.min_by(F.struct("session_id", "phase"), oldest_key).alias("w")
    ).select(
        "school_id",
        F.col("name").alias("class_name"),
        F.col("w.session_id").alias("session_id"),
        F.col("w.phase").alias("phase"),
    )
    counts = session_vote_totals(votes).select(*SESSION_KEY, "total_votes")
    status = winners.join(counts, SESSION_KEY, "left").select(
        "school_id",
        "class_name",
        "phase",
        F.coalesce("total_votes", F.lit(0)).alias("total_votes"),
        F.lit(True).alias("is_active"),
    )
    return classes.select("school_id", "class_id", "class_name").join(
        status, ["school_id", "class_name"], "left"
    ).select(
        "school_id",
        "class_id",
        "class_name",
        F.coalesce("is_active", F.lit(False)).alias("is_active"),
        "phase",
        "total_votes",
    )


def class_list(classes: DataFrame) -> DataFrame:
    """Classes with their 1-based position by name (code point order), ties by id."""
    w = Window.partitionBy("school_id").orderBy("class_name", "class_id")
    return classes.select(
        "school_id",
        "class_id",
        "class_name",
        "created_at",
        F.row_number().over(w).cast("int").alias("position"),
    )


def session_state() -> F.Column:
    return (
        F.when(F.col("is_discarded"), F.lit("discarded"))
        .when(F.col("is_discarded").isNull(), F.lit("unknown"))
        .when(F.col("ended_at").isNull(), F.lit("open"))
        .otherwise(F.lit("closed"))
    )


def orphan_sessions(sessions: DataFrame, classes: DataFrame, votes: DataFrame) -> DataFrame:
    """Sessions whose class is NULL or gone, with state and number of vote rows."""
    orphans = sessions.join(classes.select(*CLASS_KEY), CLASS_KEY, "left_anti")
    counts = session_vote_totals(votes).select(*SESSION_KEY, F.col("total_votes").alias("vote_rows"))
    return orphans.join(counts, SESSION_KEY, "left").select(
        "school_id",
        "session_id",
        "class_id",
        session_state().alias("state"),
        F.coalesce("vote_rows", F.lit(0)).alias("vote_rows"),
    )


def stale_open_sessions(
    sessions: DataFrame, classes: DataFrame, as_of: datetime | Column, max_hours: int = 12
) -> DataFrame:
    """Open sessions that started more than ``max_hours`` before ``as_of``.

    ``as_of`` is a wall-clock time or a column expression such as a scalar
    subquery; ``age_hours`` is whole hours, rounded down.
    """
    if isinstance(as_of, Column):
        as_of_col = as_of.cast("timestamp_ntz")
    else:
        as_of_col = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    cutoff = as_of_col - F.make_dt_interval(hours=F.lit(max_hours))
    return (
        sessions.where(is_open() & F.col("started_at").isNotNull() & (F.col("started_at") < cutoff))
        .join(_class_names(classes), CLASS_KEY, "left")
        .select(
            "school_id",
            "session_id",
            "class_id",
            "class_name",
            "started_at",
            whole_units("started_at", as_of_col, 3600).alias("age_hours"),
        )
    )


def classes_with_several_open(sessions: DataFrame) -> DataFrame:
    """Classes (by id) with at least two open sessions."""
    return (
        sessions.where(is_open() & F.col("class_id").isNotNull())
        .groupBy("school_id", "class_id")
        .agg(
            F.count(F.lit(1)).alias("open_count"),
            F.min("started_at").alias("oldest_start"),
            F.max("started_at").alias("newest_start"),
            F.min("session_id").alias("oldest_session_id"),
        )
        .where(F.col("open_count") >= 2)
    )


def class_silence_report(classes: DataFrame, sessions: DataFrame, min_days: int = 5) -> DataFrame:
    """Classes without a closed session on their school's last ``min_days`` or more school days.

    A school day is a date on which the school closed a session of any class,
    so weekends and holidays do not count. A class that never had one is
    judged from the day it was created, or over all days if that is unknown.
    """
    closed = sessions.where(is_closed() & F.col("started_at").isNotNull()).select(
        "school_id", "class_id", F.to_date("started_at").alias("date")
    )
    # One entry per calendar day and school, so the lists stay short.
    days = closed.groupBy("school_id").agg(F.collect_set("date").alias("days"))
    last = closed.groupBy(*CLASS_KEY).agg(F.max("date").alias("last_session_date"))
    since = F.coalesce("last_session_date", F.to_date("created_at"))
    return (
        classes.join(last, CLASS_KEY, "left")
        .join(days, "school_id", "left")
        .withColumn("days", F.coalesce("days", F.array().cast("array<date>")))
        .withColumn("_since", since)
        .withColumn("silent_days", F.size(F.filter("days", lambda d: F.col("_since").isNull() | (d > F.col("_since")))).cast("bigint"))
        .where(F.col("silent_days") >= min_days)
        .select("school_id", "class_id", "class_name", "last_session_date", "silent_days")
    )
