"""Dashboard figures computed from report facts and legacy session logs.

Most reports start from :func:`fact_counts`, which counts votes per session
(and per day, label or hour where the report needs it) before joining the
sessions and classes, so the joins see one row per session group rather
than one per vote. Reports then re-aggregate with sums, which Spark splits
into a partial (map-side) and a final step; a school holding a large share
of the votes therefore never lands whole in one task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.exprs import (
    is_closed,
    known_total,
    month_start,
    not_discarded,
    share,
    share_or_zero,
    summed_counts,
    whole_units,
)
from tallyspark.functions.labels import ARRIVAL, COUNT_COLUMNS, GOING_HOME, GUT, MITTEL, SCHLECHT
from tallyspark.operators.facts import (
    CLASS_KEY,
    SESSION_KEY,
    fact_counts,
    parted_by_session,
    session_vote_totals,
    vote_facts,
)


def _selected(column: str, values: list[str] | None) -> Column:
    """None selects every non-null value; an empty list selects nothing."""
    if values is None:
        return F.col(column).isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return F.col(column).isin(list(values))


def _timed(votes: DataFrame) -> DataFrame:
    return votes.where(F.col("voted_at").isNotNull())


def _in_date_range(start: date, end: date) -> Column:
    """voted_at on a calendar day in [start, end], written on the raw column
    so that Parquet row groups outside the range are skipped."""
    lo = F.lit(start.isoformat()).cast("timestamp_ntz")
    hi = F.lit((end + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return (F.col("voted_at") >= lo) & (F.col("voted_at") < hi)


# ---------------------------------------------------------------- per school


def legacy_school_counts(session_logs: DataFrame) -> DataFrame:
    """Per non-null school: summed non-null legacy counts and number of rows."""
    return (
        session_logs.where(F.col("school_id").isNotNull())
        .groupBy("school_id")
        .agg(*summed_counts(), F.count(F.lit(1)).alias("legacy_rows"))
    )


def new_school_counts(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per school with a fact: exact-label counts of its facts."""
    return (
        fact_counts(votes, sessions, classes)
        .groupBy("school_id")
        .agg(*summed_counts())
    )


def school_label_counts(
    votes: DataFrame, sessions: DataFrame, classes: DataFrame, session_logs: DataFrame
) -> DataFrame:
    """Per school with a fact or a legacy row: new plus legacy label counts.

    Both sides are aggregated per school first, so the union and the final
    sum handle one or two rows per school.
    """
    new = new_school_counts(votes, sessions, classes).withColumn("legacy_rows", F.lit(0).cast("bigint"))
    old = legacy_school_counts(session_logs)
    return (
        new.unionByName(old)
        .groupBy("school_id")
        .agg(*summed_counts([*COUNT_COLUMNS, "legacy_rows"]))
        .withColumn("total_votes", known_total())
    )


def overall_kpis(
    votes: DataFrame, sessions: DataFrame, classes: DataFrame, session_logs: DataFrame
) -> DataFrame:
    """Headline figures per school: counts from facts and legacy rows, shares, sessions.

    Facts include open sessions; session_count counts closed sessions (any
    class, with or without votes) plus legacy rows. A zero total gives 0.0.
    """
    counts = school_label_counts(votes, sessions, classes, session_logs)
    closed = (
        sessions.where(is_closed())
        .groupBy("school_id")
        .agg(F.count(F.lit(1)).alias("closed_sessions"))
    )
    return counts.join(closed, "school_id", "left").select(
        "school_id",
        *COUNT_COLUMNS,
        "total_votes",
        share_or_zero("gut_count", "total_votes").alias("pct_gut"),
        share_or_zero("schlecht_count", "total_votes").alias("pct_schlecht"),
        (F.coalesce("closed_sessions", F.lit(0)) + F.col("legacy_rows")).alias("session_count"),
    )


def label_shares(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Each label's share of the three-label sum, for any frame with the three count columns.

    Three rows (``vote``, ``vote_count``, ``share``) per input row whose sum is
    above 0; a label with count 0 still has its row.
    """
    total = known_total()
    return (
        counts.where(total > 0)
        .select(
            *keys,
            total.alias("_total"),
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(lbl).alias("vote"), F.col(c).alias("vote_count"))
                        for lbl, c in zip((GUT, MITTEL, SCHLECHT), COUNT_COLUMNS)
                    ]
                )
            ),
        )
        .select(*keys, "vote", "vote_count", share("vote_count", "_total").alias("share"))
    )


def vote_shares(
    votes: DataFrame, sessions: DataFrame, classes: DataFrame, session_logs: DataFrame
) -> DataFrame:
    """Each label's share of the three-label total per school; no rows for a zero total."""
    return label_shares(school_label_counts(votes, sessions, classes, session_logs), ["school_id"])


def school_ranking(
    votes: DataFrame, sessions: DataFrame, classes: DataFrame, session_logs: DataFrame
) -> DataFrame:
    """Schools ranked by good share across new and legacy data (dense rank, highest first).

    Ranks are computed over the distinct rounded shares, usually 1001 at most,
    instead of a window over every school in one task.
    """
    counts = school_label_counts(votes, sessions, classes, session_logs).where(
        F.col("total_votes") > 0
    ).select("school_id", "total_votes", share("gut_count", "total_votes").alias("pct_gut"))
    ranks = counts.select("pct_gut").distinct().select(
        "pct_gut",
        F.dense_rank().over(Window.orderBy(F.desc("pct_gut"))).cast("int").alias("rank"),
    )
    return counts.join(ranks, "pct_gut").select(
        "school_id", "total_votes", "pct_gut", "rank"
    )


def legacy_vs_new(
    votes: DataFrame, sessions: DataFrame, classes: DataFrame, session_logs: DataFrame
) -> DataFrame:
    """Per school: good and bad shares of legacy results next to those of new votes."""
    new = new_school_counts(votes, sessions, classes).select(
        "school_id",
        known_total().alias("new_total"),
        F.col("gut_count").alias("new_gut"),
        F.col("schlecht_count").alias("new_schlecht"),
        F.lit(0).cast("bigint").alias("legacy_total"),
        F.lit(0).cast("bigint").alias("legacy_gut"),
        F.lit(0).cast("bigint").alias("legacy_schlecht"),
    )
    old = legacy_school_counts(session_logs).select(
        "school_id",
        F.lit(0).cast("bigint").alias("new_total"),
        F.lit(0).cast("bigint").alias("new_gut"),
        F.lit(0).cast("bigint").alias("new_schlecht"),
        known_total().alias("legacy_total"),
        F.col("gut_count").alias("legacy_gut"),
        F.col("schlecht_count").alias("legacy_schlecht"),
    )
    cols = ["new_total", "new_gut", "new_schlecht", "legacy_total", "legacy_gut", "legacy_schlecht"]
    both = new.unionByName(old).groupBy("school_id").agg(*summed_counts(cols))
    return both.select(
        "school_id",
        "legacy_total",
        "new_total",
        share("legacy_gut", "legacy_total").alias("legacy_pct_gut"),
        share("legacy_schlecht", "legacy_total").alias("legacy_pct_schlecht"),
        share("new_gut", "new_total").alias("new_pct_gut"),
        share("new_schlecht", "new_total").alias("new_pct_schlecht"),
    )


# ---------------------------------------------------------------- legacy


def legacy_summary(session_logs: DataFrame) -> DataFrame:
    """Legacy counts per school: sums skip NULLs; the share is NULL for a zero total."""
    return (
        legacy_school_counts(session_logs)
        .withColumn("total_votes", known_total())
        .select(
            "school_id",
            *COUNT_COLUMNS,
            "total_votes",
            F.col("legacy_rows").alias("session_count"),
            share("gut_count", "total_votes").alias("pct_gut"),
        )
    )


def legacy_rows(session_logs: DataFrame) -> DataFrame:
    """Raw legacy rows of known schools; NULL counts stay NULL."""
    return session_logs.where(F.col("school_id").isNotNull()).select(
        "school_id", "log_id", "logged_at", "phase", *COUNT_COLUMNS
    )


def monthly_trend_with_legacy(
    votes: DataFrame, sessions: DataFrame, classes: DataFrame, session_logs: DataFrame
) -> DataFrame:
    """Per school and month: label counts from facts and legacy rows together."""
    new = (
        fact_counts(_timed(votes), sessions, classes, by={"month": month_start("voted_at")})
        .groupBy("school_id", "month")
        .agg(*summed_counts())
        .withColumn("legacy_rows", F.lit(0).cast("bigint"))
    )
    old = (
        session_logs.where(F.col("school_id").isNotNull() & F.col("logged_at").isNotNull())
        .groupBy("school_id", month_start("logged_at").alias("month"))
        .agg(*summed_counts(), F.count(F.lit(1)).alias("legacy_rows"))
    )
    return (
        new.unionByName(old)
        .groupBy("school_id", "month")
        .agg(*summed_counts([*COUNT_COLUMNS, "legacy_rows"]))
        .withColumn("total_votes", known_total())
        .select(
            "school_id",
            "month",
            *COUNT_COLUMNS,
            "legacy_rows",
            "total_votes",
            share("gut_count", "total_votes").alias("pct_gut"),
        )
    )


# ---------------------------------------------------------------- by label


def daily_vote_counts(
    votes: DataFrame,
    sessions: DataFrame,
    classes: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Facts per day and stored label; the range applies only when both ends are given."""
    timed = filter_dates(_timed(votes), start_date, end_date)
    return (
        fact_counts(timed, sessions, classes, by={"date": F.to_date("voted_at"), "vote": F.col("vote")})
        .groupBy("school_id", "date", "vote")
        .agg(F.sum("all_votes").alias("vote_count"))
    )


def phase_vote_counts(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Facts per stored phase and stored label, including facts without a time."""
    return (
        fact_counts(votes, sessions, classes, by={"vote": F.col("vote")})
        .groupBy("school_id", "phase", "vote")
        .agg(F.sum("all_votes").alias("vote_count"))
    )


def class_vote_counts(
    votes: DataFrame,
    sessions: DataFrame,
    classes: DataFrame,
    class_names: list[str] | None = None,
    phases: list[str] | None = None,
) -> DataFrame:
    """Facts per class name and label for a selection; classes sharing a name merge."""
    return (
        fact_counts(votes, sessions, classes, by={"vote": F.col("vote")})
        .where(_selected("class_name", class_names) & _selected("phase", phases))
        .groupBy("school_id", "class_name", "vote")
        .agg(F.sum("all_votes").alias("vote_count"))
    )


# ---------------------------------------------------------------- by class


def class_totals(
    votes: DataFrame,
    sessions: DataFrame,
    classes: DataFrame,
    class_names: list[str] | None = None,
    phases: list[str] | None = None,
) -> DataFrame:
    """Per selected class name: the three counts, their sum and the latest vote time."""
    return (
        fact_counts(votes, sessions, classes, extra=[F.max("voted_at").alias("last_voted_at")])
        .where(_selected("class_name", class_names) & _selected("phase", phases))
        .groupBy("school_id", "class_name")
        .agg(*summed_counts(), F.max("last_voted_at").alias("last_voted_at"))
        .select(
            "school_id",
            "class_name",
            *COUNT_COLUMNS,
            known_total().alias("total_votes"),
            "last_voted_at",
        )
    )


def class_report(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per class name with a fact: counts, shares, closed sessions and latest vote."""
    by_name = (
        fact_counts(votes, sessions, classes, extra=[F.max("voted_at").alias("last_voted_at")])
        .groupBy("school_id", "class_name")
        .agg(*summed_counts(), F.max("last_voted_at").alias("last_voted_at"))
        .withColumn("total_votes", known_total())
    )
    closed = (
        sessions.where(is_closed())
        .join(classes.select("school_id", "class_id", "class_name"), CLASS_KEY)
        .groupBy("school_id", "class_name")
        .agg(F.count(F.lit(1)).alias("closed_sessions"))
    )
    return by_name.join(closed, ["school_id", "class_name"], "left").select(
        "school_id",
        "class_name",
        *COUNT_COLUMNS,
        "total_votes",
        share("gut_count", "total_votes").alias("pct_gut"),
        share("schlecht_count", "total_votes").alias("pct_schlecht"),
        F.coalesce("closed_sessions", F.lit(0)).alias("closed_sessions"),
        "last_voted_at",
    )


def class_participation(sessions: DataFrame, classes: DataFrame, votes: DataFrame) -> DataFrame:
    """Per class name: closed sessions, their vote rows and votes per closed session."""
    closed = (
        sessions.where(is_closed())
        .select("school_id", "session_id", "class_id")
        .join(classes.select("school_id", "class_id", "class_name"), CLASS_KEY)
    )
    counts = session_vote_totals(votes).select(*SESSION_KEY, "total_votes")
    return (
        closed.join(counts, SESSION_KEY, "left")
        .groupBy("school_id", "class_name")
        .agg(
            F.count(F.lit(1)).alias("closed_sessions"),
            F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint").alias("vote_rows"),
        )
        .withColumn("avg_votes", F.col("vote_rows").cast("double") / F.col("closed_sessions"))
    )


def top_bad_classes(
    votes: DataFrame,
    sessions: DataFrame,
    classes: DataFrame,
    k: int = 5,
    min_votes: int = 20,
) -> DataFrame:
    """Per school, the k class names with the highest bad share among those with enough votes.

    Ties go to more votes, then the name in code point order. The ranking
    window runs over the per-name totals, one short list per school.
    """
    per_name = (
        fact_counts(votes, sessions, classes)
        .groupBy("school_id", "class_name")
        .agg(*summed_counts())
        .withColumn("total_votes", known_total())
        .where(F.col("total_votes") >= F.lit(min_votes))
        .withColumn("pct_schlecht", share("schlecht_count", "total_votes"))
    )
    w = Window.partitionBy("school_id").orderBy(
        F.desc("pct_schlecht"), F.desc("total_votes"), F.asc("class_name")
    )
    return (
        per_name.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= F.lit(k))
        .select("school_id", "rank", "class_name", "total_votes", "pct_schlecht")
    )


# ---------------------------------------------------------------- by time


def vote_date_bounds(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """First and last vote date per school, over facts with a time."""
    return (
        fact_counts(
            _timed(votes),
            sessions,
            classes,
            extra=[F.min("voted_at").alias("first_at"), F.max("voted_at").alias("last_at")],
        )
        .groupBy("school_id")
        .agg(
            F.to_date(F.min("first_at")).alias("first_date"),
            F.to_date(F.max("last_at")).alias("last_date"),
        )
    )


def daily_share_trend(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per school and day: label counts, other labels, and good and bad shares."""
    return (
        fact_counts(_timed(votes), sessions, classes, by={"date": F.to_date("voted_at")})
        .groupBy("school_id", "date")
        .agg(*summed_counts(), F.sum("all_votes").alias("all_votes"))
        .withColumn("total_votes", known_total())
        .select(
            "school_id",
            "date",
            *COUNT_COLUMNS,
            (F.col("all_votes") - F.col("total_votes")).alias("other_count"),
            "total_votes",
            share("gut_count", "total_votes").alias("pct_gut"),
            share("schlecht_count", "total_votes").alias("pct_schlecht"),
        )
    )


def rolling_week_share(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per school and day with facts: shares over the seven calendar days ending that day.

    Each day's counts are sent to the seven days whose window contains it,
    then summed per target day; a target day is kept only if one of the rows
    it received is its own (offset 0), so the facts are read once.
    This keeps the work split by (school, day) instead of one window task per
    school.
    """
    daily = (
        fact_counts(_timed(votes), sessions, classes, by={"date": F.to_date("voted_at")})
        .groupBy("school_id", "date")
        .agg(*summed_counts())
    )
    spread = daily.select(
        "school_id",
        "date",
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("offset"),
        *COUNT_COLUMNS,
    ).select(
        "school_id",
        F.date_add("date", F.col("offset")).alias("date"),
        (F.col("offset") == 0).alias("own_day"),
        *COUNT_COLUMNS,
    )
    return (
        spread.groupBy("school_id", "date")
        .agg(*summed_counts(), F.bool_or("own_day").alias("has_facts"))
        .where(F.col("has_facts"))
        .withColumn("window_votes", known_total())
        .select(
            "school_id",
            "date",
            "window_votes",
            share("gut_count", "window_votes").alias("pct_gut"),
            share("schlecht_count", "window_votes").alias("pct_schlecht"),
        )
    )


def mood_alert_days(
    votes: DataFrame,
    sessions: DataFrame,
    classes: DataFrame,
    min_votes: int = 20,
    margin: float = 20.0,
) -> DataFrame:
    """School days whose bad share is at least ``margin`` points above the school's own."""
    daily = (
        fact_counts(_timed(votes), sessions, classes, by={"date": F.to_date("voted_at")})
        .groupBy("school_id", "date")
        .agg(*summed_counts())
        .withColumn("day_votes", known_total())
    )
    school = daily.groupBy("school_id").agg(
        F.try_divide(F.sum("schlecht_count") * F.lit(100), F.sum("day_votes")).alias("school_pct")
    )
    return (
        daily.where(F.col("day_votes") >= F.lit(min_votes))
        .withColumn("day_pct", F.try_divide(F.col("schlecht_count") * F.lit(100), F.col("day_votes")))
        .join(school, "school_id")
        .where(F.col("day_pct") >= F.col("school_pct") + F.lit(float(margin)))
        .select("school_id", "date", "day_votes", "day_pct", "school_pct")
    )


def vote_hour_profile(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per school and hour of day: label counts and all facts."""
    return (
        fact_counts(_timed(votes), sessions, classes, by={"hour": F.hour("voted_at").cast("int")})
        .groupBy("school_id", "hour")
        .agg(*summed_counts(), F.sum("all_votes").alias("all_votes"))
    )


def weekday_profile(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per school, phase and weekday (1 = Monday): label counts and bad share."""
    return (
        fact_counts(
            _timed(votes),
            sessions,
            classes,
            by={"weekday": (F.weekday(F.to_date("voted_at")) + F.lit(1)).cast("int")},
        )
        .groupBy("school_id", "phase", "weekday")
        .agg(*summed_counts())
        .withColumn("total_votes", known_total())
        .withColumn("pct_schlecht", share("schlecht_count", "total_votes"))
    )


def phase_report(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per school and stored phase: counts and good and bad shares."""
    return (
        fact_counts(votes, sessions, classes)
        .groupBy("school_id", "phase")
        .agg(*summed_counts())
        .withColumn("total_votes", known_total())
        .select(
            "school_id",
            "phase",
            *COUNT_COLUMNS,
            "total_votes",
            share("gut_count", "total_votes").alias("pct_gut"),
            share("schlecht_count", "total_votes").alias("pct_schlecht"),
        )
    )


# ---------------------------------------------------------------- selections


def filter_options(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct class names and phases that have facts, as (dimension, value) rows."""
    groups = (
        fact_counts(votes, sessions, classes)
        .select("school_id", "class_name", "phase")
        .distinct()
    )
    return (
        groups.select(
            "school_id",
            F.inline(
                F.array(
                    F.struct(F.lit("class_name").alias("dimension"), F.col("class_name").alias("value")),
                    F.struct(F.lit("phase").alias("dimension"), F.col("phase").alias("value")),
                )
            ),
        )
        .where(F.col("value").isNotNull())
        .distinct()
    )


def filter_dates(facts: DataFrame, start_date: date | None, end_date: date | None) -> DataFrame:
    """Facts whose vote date is within [start, end], both ends included.

    Unless both ends are given nothing is filtered. The bound is written on
    ``voted_at`` itself so that it reaches the Parquet scan.
    """
    if start_date is None or end_date is None:
        return facts
    return facts.where(_in_date_range(start_date, end_date))


def filter_selection(
    facts: DataFrame, class_names: list[str] | None = None, phases: list[str] | None = None
) -> DataFrame:
    """Facts of the selected class names and phases, compared exactly.

    ``None`` selects every non-null value; an empty list selects nothing.
    """
    return facts.where(_selected("class_name", class_names) & _selected("phase", phases))


def vote_date_filter(
    votes: DataFrame,
    sessions: DataFrame,
    classes: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Facts whose vote date is within [start, end]; everything when a bound is missing."""
    facts = vote_facts(filter_dates(votes, start_date, end_date), sessions, classes)
    return facts.select("school_id", "vote_id", "vote", "voted_at", "date")


def class_phase_selection(
    votes: DataFrame,
    sessions: DataFrame,
    classes: DataFrame,
    class_names: list[str] | None = None,
    phases: list[str] | None = None,
) -> DataFrame:
    """Facts of the selected class names and phases, by exact comparison."""
    return filter_selection(vote_facts(votes, sessions, classes), class_names, phases).select(
        "school_id", "vote_id", "class_name", "phase", "vote"
    )


def session_history(
    votes: DataFrame,
    sessions: DataFrame,
    classes: DataFrame,
    class_names: list[str] | None = None,
) -> DataFrame:
    """Closed sessions of selected class names that have facts, newest first when sorted.

    No phase filter. Sessions of missing classes never appear.
    """
    names_with_facts = (
        fact_counts(votes, sessions, classes)
        .where(_selected("class_name", class_names))
        .select("school_id", "class_name")
        .distinct()
    )
    closed = (
        sessions.where(is_closed())
        .select("school_id", "session_id", "class_id", "phase", "started_at", "ended_at")
        .join(classes.select("school_id", "class_id", "class_name"), CLASS_KEY)
        .join(names_with_facts, ["school_id", "class_name"], "left_semi")
    )
    counts = session_vote_totals(votes)
    return (
        closed.join(counts, SESSION_KEY, "left")
        .fillna(0, subset=[*COUNT_COLUMNS, "total_votes"])
        .select(
            "school_id",
            "session_id",
            "class_name",
            "phase",
            "started_at",
            "ended_at",
            *COUNT_COLUMNS,
            "total_votes",
        )
    )


# ---------------------------------------------------------------- approximate


def approx_session_size_quantiles(sessions: DataFrame, votes: DataFrame) -> DataFrame:
    """Per school and phase: exact count of closed sessions, approximate p50 and p90 of votes each.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    split across tasks; its default accuracy bounds the rank error at 0.01%.
    """
    closed = sessions.where(is_closed()).select("school_id", "session_id", "phase")
    sizes = session_vote_totals(votes).select(*SESSION_KEY, F.col("total_votes").alias("size"))
    return (
        closed.join(sizes, SESSION_KEY, "left")
        .withColumn("size", F.coalesce("size", F.lit(0)))
        .groupBy("school_id", "phase")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.percentile_approx("size", [0.5, 0.9]).alias("q"),
        )
        .select(
            "school_id",
            "phase",
            "sessions",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
        )
    )


def approx_voting_classes_per_month(
    votes: DataFrame, sessions: DataFrame, classes: DataFrame
) -> DataFrame:
    """Per school and month: approximate number of distinct classes with facts (HyperLogLog++)."""
    return (
        fact_counts(_timed(votes), sessions, classes, by={"month": month_start("voted_at")})
        .groupBy("school_id", "month")
        .agg(F.approx_count_distinct("class_id", rsd=0.01).alias("estimate"))
        .select(
            "school_id",
            "month",
            F.greatest(F.col("estimate"), F.lit(1)).cast("bigint").alias("classes_estimate"),
        )
    )


# ---------------------------------------------------------------- further reports


def session_duration_profile(sessions: DataFrame) -> DataFrame:
    """Per school and phase: closed sessions with a sane length, and their median and p90 minutes.

    Length is whole minutes from start to end (rounded down); sessions
    without a start or ending before they began are left out. ``percentile``
    is exact; it keeps one counter per distinct length, and lengths in whole
    minutes take few distinct values.
    """
    minutes = whole_units("started_at", "ended_at", 60)
    timed = sessions.where(
        is_closed() & F.col("started_at").isNotNull() & (F.col("ended_at") >= F.col("started_at"))
    ).select("school_id", "phase", minutes.alias("minutes"))
    return timed.groupBy("school_id", "phase").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile("minutes", F.lit(0.5)).alias("median_minutes"),
        F.percentile("minutes", F.lit(0.9)).alias("p90_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def late_vote_report(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per school and day: facts cast after their session had ended, and how late.

    Votes meet only the ended sessions that report facts (not discarded, class
    present), in one join on the session key.
    """
    ended = (
        sessions.where(is_closed())
        .select("school_id", "session_id", "class_id", "ended_at")
        .join(classes.select("school_id", "class_id"), CLASS_KEY, "left_semi")
        .drop("class_id")
    )
    late = (
        parted_by_session(votes.select(*SESSION_KEY, "voted_at"))
        .where(F.col("voted_at").isNotNull())
        .join(ended, SESSION_KEY, "inner")
        .where(F.col("voted_at") > F.col("ended_at"))
    )
    return late.groupBy("school_id", F.to_date("voted_at").alias("date")).agg(
        F.count(F.lit(1)).alias("late_votes"),
        F.count_distinct("session_id").alias("late_sessions"),
        F.max(whole_units("ended_at", "voted_at", 60)).alias("max_minutes_late"),
    )


def class_monthly_trend(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per class name and month: label counts and good and bad shares, the class view over time."""
    return (
        fact_counts(_timed(votes), sessions, classes, by={"month": month_start("voted_at")})
        .groupBy("school_id", "class_name", "month")
        .agg(*summed_counts())
        .withColumn("total_votes", known_total())
        .withColumn("pct_gut", share("gut_count", "total_votes"))
        .withColumn("pct_schlecht", share("schlecht_count", "total_votes"))
    )


def school_year_start(ts: str | Column) -> Column:
    """First day of the school year (starting 1 August) that a timestamp falls in."""
    c = F.col(ts) if isinstance(ts, str) else ts
    year = F.year(c) - F.when(F.month(c) < 8, 1).otherwise(0)
    return F.make_date(year, F.lit(8), F.lit(1))


def phase_gap_by_class(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per class name: bad share on arrival, bad share going home, and the difference.

    A positive ``gap`` means the class leaves school in a worse mood than it
    arrived. Only the two standard phases count; a share is NULL without
    votes in that phase, and so is the gap.
    """
    per_phase = (
        fact_counts(votes, sessions, classes)
        .where(F.col("phase").isin(ARRIVAL, GOING_HOME))
        .groupBy("school_id", "class_name")
        .agg(
            *[
                F.coalesce(F.sum(F.when(F.col("phase") == p, F.col(c))), F.lit(0)).cast("bigint").alias(f"{tag}_{c}")
                for p, tag in ((ARRIVAL, "arrival"), (GOING_HOME, "home"))
                for c in COUNT_COLUMNS
            ]
        )
    )
    arrival_total = sum((F.col(f"arrival_{c}") for c in COUNT_COLUMNS), F.lit(0))
    home_total = sum((F.col(f"home_{c}") for c in COUNT_COLUMNS), F.lit(0))
    return per_phase.select(
        "school_id",
        "class_name",
        arrival_total.alias("arrival_votes"),
        home_total.alias("home_votes"),
        share("arrival_schlecht_count", arrival_total).alias("arrival_pct_schlecht"),
        share("home_schlecht_count", home_total).alias("home_pct_schlecht"),
    ).withColumn("gap", F.round(F.col("home_pct_schlecht") - F.col("arrival_pct_schlecht"), 1))


def class_participation_trend(sessions: DataFrame, classes: DataFrame, votes: DataFrame) -> DataFrame:
    """Per class name and school year: closed sessions, their vote rows and votes per session."""
    closed = (
        sessions.where(is_closed() & F.col("started_at").isNotNull())
        .select("school_id", "session_id", "class_id", school_year_start("started_at").alias("school_year"))
        .join(classes.select("school_id", "class_id", "class_name"), CLASS_KEY)
    )
    counts = session_vote_totals(votes).select(*SESSION_KEY, "total_votes")
    return (
        closed.join(counts, SESSION_KEY, "left")
        .groupBy("school_id", "class_name", "school_year")
        .agg(
            F.count(F.lit(1)).alias("closed_sessions"),
            F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint").alias("vote_rows"),
        )
        .withColumn("avg_votes", F.col("vote_rows").cast("double") / F.col("closed_sessions"))
    )


def session_first_vote_delay(sessions: DataFrame, votes: DataFrame) -> DataFrame:
    """Per school and phase: how long after opening a session its first vote comes.

    Sessions that are not discarded, have a start and at least one timed
    vote count. Delay is whole seconds from ``started_at`` to the earliest
    ``voted_at``; a first vote stamped before the start is counted in
    ``before_start`` and left out of the percentiles (exact ``percentile``,
    one counter per distinct delay).
    """
    first = (
        votes.where(F.col("session_id").isNotNull() & F.col("voted_at").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(F.min("voted_at").alias("first_vote"))
    )
    delays = (
        sessions.where(not_discarded() & F.col("started_at").isNotNull())
        .select("school_id", "session_id", "phase", "started_at")
        .join(first, SESSION_KEY, "inner")
        .select(
            "school_id",
            "phase",
            (F.col("first_vote") < F.col("started_at")).alias("early"),
            whole_units("started_at", "first_vote", 1).alias("delay"),
        )
    )
    in_order = F.when(~F.col("early"), F.col("delay"))
    return delays.groupBy("school_id", "phase").agg(
        F.count_if(~F.col("early")).alias("sessions"),
        F.count_if(F.col("early")).alias("before_start"),
        F.percentile(in_order, F.lit(0.5)).alias("median_seconds"),
        F.percentile(in_order, F.lit(0.9)).alias("p90_seconds"),
    )


def dashboard_cube(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Fact counts for every combination of day, phase and class, each split by value or summed over.

    ``by_date``, ``by_phase`` and ``by_class`` tell which are split; a
    dimension summed over is NULL. Facts without a time are in no day but in
    all other rows. Facts are counted per session and day, then per value of
    all three dimensions, before the eight groupings multiply the rows.
    """
    dims = {"date": "by_date", "phase": "by_phase", "class_name": "by_class"}
    counts = [*COUNT_COLUMNS, "other_count"]
    finest = (
        fact_counts(votes, sessions, classes, by={"date": F.to_date("voted_at")})
        .withColumn("other_count", F.col("all_votes") - known_total())
        .groupBy("school_id", *dims)
        .agg(*summed_counts(counts))
    )
    sets = [["school_id", *(d for i, d in enumerate(dims) if chosen >> i & 1)] for chosen in range(8)]
    return (
        finest.groupingSets([[F.col(c) for c in s] for s in sets], "school_id", *dims)
        .agg(*[(F.grouping(d) == 0).alias(flag) for d, flag in dims.items()], *summed_counts(counts))
        .where(~F.col("by_date") | F.col("date").isNotNull())
        .select("school_id", *dims.values(), *dims, *counts, known_total().alias("total_votes"))
    )
