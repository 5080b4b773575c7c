"""Data-quality reports: rows that the dashboards leave out or treat specially."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tallyspark.functions.exprs import is_open, not_discarded
from tallyspark.functions.labels import PHASES, VOTE_LABELS
from tallyspark.operators.facts import CLASS_KEY, SESSION_KEY, parted_by_session


def data_quality_report(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per school in votes: counts of vote rows by the reason reports skip or bend them.

    A row may fall in several counts. Votes meet sessions in one shuffle join
    on the session key; classes only contribute an existence flag.
    """
    s = sessions.select(
        "school_id",
        "session_id",
        "class_id",
        "ended_at",
        "is_discarded",
        F.lit(True).alias("_session_found"),
    )
    c = classes.select(*CLASS_KEY).distinct().withColumn("_class_found", F.lit(True))
    sessions_flagged = s.join(c, CLASS_KEY, "left")
    joined = parted_by_session(votes.select(*SESSION_KEY, "vote", "voted_at")).join(sessions_flagged, SESSION_KEY, "left")
    found = F.col("_session_found").isNotNull()
    return joined.groupBy("school_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~F.col("vote").isin(*VOTE_LABELS) | F.col("vote").isNull()).alias("odd_label"),
        F.count_if(~found).alias("no_session"),
        F.count_if(found & F.col("_class_found").isNull()).alias("deleted_class"),
        F.count_if(found & (F.col("is_discarded") == F.lit(True))).alias("discarded"),
        F.count_if(found & F.col("is_discarded").isNull()).alias("unknown_state"),
        F.count_if(F.col("ended_at").isNotNull() & (F.col("voted_at") > F.col("ended_at"))).alias("after_end"),
        F.count_if(F.col("voted_at").isNull()).alias("no_time"),
    )


def session_quality_report(sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per school in sessions: counts of session rows with special states or values."""
    c = classes.select(*CLASS_KEY).distinct().withColumn("_class_found", F.lit(True))
    return (
        sessions.join(c, CLASS_KEY, "left")
        .groupBy("school_id")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("_class_found").isNull()).alias("no_class"),
            F.count_if(~F.col("phase").isin(*PHASES) | F.col("phase").isNull()).alias("odd_phase"),
            F.count_if(F.col("started_at").isNull()).alias("no_start"),
            F.count_if(F.col("ended_at") < F.col("started_at")).alias("end_before_start"),
            F.count_if(F.col("is_discarded").isNull()).alias("unknown_state"),
            F.count_if(is_open()).alias("open_count"),
        )
    )


@pandas_udf(StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    """Class name stripped of Unicode white space, put in NFC form, then case-folded.

    Spark has no Unicode normalization or full case folding built in, so this
    small helper runs on Arrow batches.
    """
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).casefold()
    )


def class_name_conflicts(classes: DataFrame) -> DataFrame:
    """Groups of classes whose names differ only in outer spacing, case or Unicode form."""
    return (
        classes.withColumn("norm_name", normalized_name(F.col("class_name")))
        .groupBy("school_id", "norm_name")
        .agg(
            F.count(F.lit(1)).alias("class_count"),
            F.sort_array(F.collect_list("class_id")).alias("class_ids"),
            F.count_distinct("class_name").alias("variants"),
        )
        .where(F.col("class_count") >= 2)
    )


def legacy_repeat_groups(session_logs: DataFrame) -> DataFrame:
    """Legacy rows equal in every value but the id (NULL equal to NULL), two or more per group."""
    keys = ["school_id", "logged_at", "phase", "gut_count", "mittel_count", "schlecht_count"]
    return (
        session_logs.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("log_id").alias("first_log_id"),
            F.max("log_id").alias("last_log_id"),
        )
        .where(F.col("copies") >= 2)
    )


def tap_bursts(votes: DataFrame, sessions: DataFrame, max_gap: float = 2.5, min_taps: int = 5) -> DataFrame:
    """Runs of at least ``min_taps`` votes of one label in a session, each at most ``max_gap`` seconds after the last.

    The default gap is as long as the kiosk shows its thank-you message.
    Votes with other labels in between do not end a run; votes without a time
    count in ``session_votes`` only.
    """
    counted = sessions.where(not_discarded()).select(*SESSION_KEY)
    # One shuffle by session serves both windows and the groups.
    by_session = Window.partitionBy(*SESSION_KEY)
    by_label = Window.partitionBy(*SESSION_KEY, "vote").orderBy("voted_at")
    gap = F.make_dt_interval(secs=F.lit(max_gap))
    starts = F.col("voted_at") > F.lag("voted_at").over(by_label) + gap
    return (
        parted_by_session(votes.select(*SESSION_KEY, "vote", "voted_at"), fitting_tasks=1)
        .join(counted, SESSION_KEY, "left_semi")
        .withColumn("session_votes", F.count(F.lit(1)).over(by_session))
        .where(F.col("voted_at").isNotNull())
        .withColumn("_starts", F.coalesce(starts, F.lit(False)).cast("int"))
        .withColumn("_run", F.sum("_starts").over(by_label))
        .groupBy(*SESSION_KEY, "vote", "_run", "session_votes")
        .agg(F.min("voted_at").alias("burst_start"), F.max("voted_at").alias("burst_end"), F.count(F.lit(1)).alias("taps"))
        .where(F.col("taps") >= min_taps)
        .select(*SESSION_KEY, "vote", "burst_start", "burst_end", "taps", "session_votes")
    )
