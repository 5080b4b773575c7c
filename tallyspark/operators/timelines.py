"""Reports on how things stood at a moment, and since when they changed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exprs import label_counts, not_discarded, summed_counts
from tallyspark.functions.labels import COUNT_COLUMNS, UNKNOWN_CLASS
from tallyspark.operators.facts import CLASS_KEY, SESSION_KEY, fact_counts, parted_by_session


def peak_open_sessions(sessions: DataFrame) -> DataFrame:
    """Per school and day with a session start: the most sessions open at one moment, and when first.

    A session is open from its start up to, not including, its end; one
    without an end stays open for good, and one that ends at or before its
    start never was. ``peak_ended`` leaves out sessions without an end.

    Starts and ends are swept day by day: what was open at midnight comes from
    the sums of earlier days, so no task holds a whole school.
    """
    counted = sessions.where(
        not_discarded() & F.col("started_at").isNotNull() & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("started_at")))
    )
    ended = F.col("ended_at").isNotNull().cast("int")
    change = lambda at, all_open, with_end, starts: F.struct(
        at.alias("at"), all_open.alias("change"), with_end.alias("change_ended"), F.lit(starts).alias("starts")
    )
    start = F.col("started_at")
    changes = counted.select("school_id", F.explode(F.array(
        change(start, F.lit(1), ended, 1),
        # A day's sweep begins at midnight, also if nothing changes then.
        change(F.to_date(start).cast("timestamp_ntz"), F.lit(0), F.lit(0), 0),
        change(F.col("ended_at"), F.lit(-1), F.lit(-1), 0),
    )).alias("c")).select("school_id", "c.*").where(F.col("at").isNotNull())
    moments = changes.groupBy("school_id", F.to_date("at").alias("date"), "at").agg(
        *[F.sum(c).alias(c) for c in ("change", "change_ended", "starts")]
    )
    earlier = Window.partitionBy("school_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("school_id", "date").agg(
        *[F.sum(c).alias(c) for c in ("change", "change_ended", "starts")]
    ).select(
        "school_id", "date", F.col("starts").alias("day_starts"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in ("change", "change_ended")],
    ).where(F.col("day_starts") > 0)
    so_far = Window.partitionBy("school_id", "date").orderBy("at")
    level = lambda c: F.col(f"before_{c}") + F.sum(c).over(so_far)
    return (
        moments.join(days, ["school_id", "date"])
        .select("school_id", "date", "at", level("change").alias("open"), level("change_ended").alias("open_ended"))
        .groupBy("school_id", "date")
        .agg(F.min(F.struct(-F.col("open"), F.col("at"))).alias("peak"), F.max("open_ended").alias("peak_ended"))
        .select(
            "school_id", "date", (-F.col("peak.col1")).alias("peak_open"), F.col("peak.at").alias("peak_at"), "peak_ended"
        )
    )


def monday_mornings(sessions: DataFrame) -> Column:
    """08:00 on every Monday between the days of the first and the last session start, as an array."""
    first, last = F.to_date(F.min("started_at")), F.to_date(F.max("started_at"))
    monday = F.next_day(F.date_sub(first, 1), "Mon")
    days = F.when(monday <= last, F.sequence(monday, last, F.expr("interval 7 days"))).otherwise(F.array().cast("array<date>"))
    return sessions.select(F.transform(days, lambda d: d.cast("timestamp_ntz") + F.expr("interval 8 hours"))).scalar()


def board_as_of(
    sessions: DataFrame, classes: DataFrame, votes: DataFrame, times: Sequence[datetime] | None = None
) -> DataFrame:
    """The live board at each of ``times`` (default: Monday mornings): sessions open then, with their votes so far.

    Sessions discarded since never appear. Each session is given the times at
    which it was open, without a join; only votes of such sessions are read
    further, and they are counted per stretch between two times first.
    """
    if times is None:
        asked = monday_mornings(sessions)
    else:
        asked = F.array(*[F.lit(t).cast("timestamp_ntz") for t in sorted(set(times))]).cast("array<timestamp_ntz>")
    open_at = F.filter(
        "asked", lambda t: (t >= F.col("started_at")) & (F.col("ended_at").isNull() | (t < F.col("ended_at")))
    )
    shown = sessions.where(not_discarded()).withColumn("asked", asked).withColumn("times", open_at).where(F.size("times") > 0)
    stretch = F.array_min(F.filter("times", lambda t: t >= F.col("voted_at")))
    counts = (
        parted_by_session(votes.select(*SESSION_KEY, "vote", "voted_at"))
        .join(shown.select(*SESSION_KEY, "times"), SESSION_KEY)
        .withColumn("until", stretch)
        .where(F.col("until").isNotNull())
        .groupBy(*SESSION_KEY, "until")
        .agg(*label_counts(), F.count(F.lit(1)).alias("total_votes"))
        .groupBy(*SESSION_KEY)
        .agg(F.collect_list(F.struct("until", *COUNT_COLUMNS, "total_votes")).alias("stretches"))
    )
    by_then = lambda column: F.coalesce(
        F.aggregate(
            F.filter("stretches", lambda s: s["until"] <= F.col("as_of")), F.lit(0).cast("bigint"), lambda n, s: n + s[column]
        ),
        F.lit(0),
    ).alias(column)
    return (
        shown.join(counts, SESSION_KEY, "left")
        .join(classes.select(*CLASS_KEY, "class_name"), CLASS_KEY, "left")
        .withColumn("as_of", F.explode("times"))
        .select(
            "as_of", *SESSION_KEY, "phase", "started_at",
            F.coalesce(F.nullif(F.col("class_name"), F.lit("")), F.lit(UNKNOWN_CLASS)).alias("class_name"),
            *[by_then(c) for c in (*COUNT_COLUMNS, "total_votes")],
        )
    )


def mood_shift_days(
    votes: DataFrame, sessions: DataFrame, classes: DataFrame, min_days: int = 10, min_score: float = 4.0
) -> DataFrame:
    """Per class name: the day that best divides its days into two levels of bad votes.

    A day's value is its percentage of bad votes. The score is the difference
    of the means before and after, in standard deviations of all days, times
    the root of a*b/(a+b) for a days before and b after; both sides have at
    least ``min_days``. Classes whose values never vary are left out. The
    sums on both sides of every split come from one running sum per class.
    """
    daily = (
        fact_counts(votes.where(F.col("voted_at").isNotNull()), sessions, classes, by={"date": F.to_date("voted_at")})
        .groupBy("school_id", "class_name", "date")
        .agg(*summed_counts())
        .withColumn("known", F.col("gut_count") + F.col("mittel_count") + F.col("schlecht_count"))
        .where(F.col("known") > 0)
        .withColumn("value", F.col("schlecht_count") * 100.0 / F.col("known"))
    )
    group = Window.partitionBy("school_id", "class_name")
    before = group.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    splits = daily.select(
        "school_id", "class_name", F.col("date").alias("shift_date"),
        F.count(F.lit(1)).over(before).alias("days_before"), F.count(F.lit(1)).over(group).alias("days"),
        F.sum("value").over(before).alias("sum_before"), F.sum("value").over(group).alias("sum_all"),
        F.stddev_pop("value").over(group).alias("spread"),
        (F.max("value").over(group) > F.min("value").over(group)).alias("varies"),
    ).withColumn("days_after", F.col("days") - F.col("days_before")).where(
        (F.col("days_before") >= min_days) & (F.col("days_after") >= min_days) & F.col("varies")
    )
    scored = (
        splits.withColumn("pct_before", F.col("sum_before") / F.col("days_before"))
        .withColumn("pct_after", (F.col("sum_all") - F.col("sum_before")) / F.col("days_after"))
        .withColumn(
            "score",
            F.abs(F.col("pct_after") - F.col("pct_before"))
            * F.sqrt(F.col("days_before") * F.col("days_after") / F.col("days")) / F.col("spread"),
        )
        .withColumn("best", F.max("score").over(group))
    )
    columns = ["shift_date", "days_before", "days_after", "pct_before", "pct_after", "score"]
    # Scores within a billionth count as equal: the earliest day wins.
    first = F.min(F.when(F.col("score") >= F.col("best") - 1e-9, F.struct(*columns))).alias("s")
    return scored.groupBy("school_id", "class_name").agg(first).select(
        "school_id", "class_name", *[f"s.{c}" for c in columns], (F.col("s.score") >= min_score).alias("is_shift")
    )
