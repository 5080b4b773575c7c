"""Report facts: votes of sessions that are not discarded and whose class exists.

Every report counts these facts. Two shapes are offered:

* :func:`vote_facts` gives one row per fact, for callers that need the rows.
* :func:`fact_counts` first aggregates votes per session (and any extra
  grouping such as day or label), then joins the much smaller result to the
  sessions and classes. A session holds many votes, so the join and its
  shuffle see one row per session group instead of one per vote. Catalyst
  does not push an aggregate below a join by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.exprs import label_counts, not_discarded

SESSION_KEY = ["school_id", "session_id"]
CLASS_KEY = ["school_id", "class_id"]
#: Single votes that one task sorts at most, unless a session has more. Each takes up to 300 bytes of its memory.
VOTES_PER_TASK = 1_000_000


def parted_by_session(votes: DataFrame, fitting_tasks: int | None = None) -> DataFrame:
    """``votes`` shuffled by session into as many parts as their number needs, for steps that sort single votes.

    Spark's own number of parts is fixed, and it joins small parts by their
    compressed size, so that a task's memory would grow with the table. Votes
    that fit ``fitting_tasks`` tasks (default: Spark's own number of parts) stay
    as they are, so a join can still broadcast its other side. The votes are
    counted first; stored tables give that number without reading any column.
    """
    if fitting_tasks is None:
        fitting_tasks = int(votes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = -(-votes.count() // VOTES_PER_TASK)
    return votes.repartition(parts, *SESSION_KEY) if parts > fitting_tasks else votes


def fact_sessions(sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Sessions whose votes are facts, with their phase, start and class name.

    A session with a NULL discard flag (unknown state) or a NULL or deleted
    class is left out; the inner join on the class key does both.
    """
    s = sessions.where(not_discarded()).select(
        "school_id",
        "session_id",
        "class_id",
        "phase",
        F.col("started_at").alias("session_start"),
    )
    c = classes.select("school_id", "class_id", "class_name")
    return s.join(c, CLASS_KEY, "inner")


def vote_facts(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per fact with the session's phase and start and the class's name.

    ``date`` and ``hour`` come from ``voted_at`` and are NULL with it. No
    trimming and no label check: odd labels are facts too.
    """
    fs = fact_sessions(sessions, classes)
    single = votes if votes.isStreaming else parted_by_session(votes)
    return single.join(fs, SESSION_KEY, "inner").select(
        "school_id",
        "vote_id",
        "vote",
        "voted_at",
        "phase",
        "session_start",
        "class_name",
        "class_id",
        "session_id",
        F.to_date("voted_at").alias("date"),
        F.hour("voted_at").cast("int").alias("hour"),
    )


def per_session_counts(votes: DataFrame) -> DataFrame:
    """Per (school_id, session_id): exact-label counts and ``all_votes`` of any label.

    Every per-session count in the library comes from this one aggregate, so
    a query that needs it twice shuffles the votes once (the exchange is
    reused).
    """
    return (
        votes.where(F.col("session_id").isNotNull())
        .groupBy("school_id", "session_id")
        .agg(*label_counts(), F.count(F.lit(1)).alias("all_votes"))
    )


def fact_counts(
    votes: DataFrame,
    sessions: DataFrame,
    classes: DataFrame,
    by: dict[str, Column] | None = None,
    extra: list[Column] | None = None,
) -> DataFrame:
    """Facts counted per session and the ``by`` columns, then joined to the session.

    Output columns: ``school_id, session_id``, the ``by`` columns,
    ``gut_count, mittel_count, schlecht_count`` (exact labels),
    ``all_votes`` (any label), any ``extra`` aggregates, then ``class_id,
    phase, session_start, class_name``. Callers re-aggregate with sums.
    """
    if not by and not extra:
        per_session = per_session_counts(votes)
    else:
        grouping = [F.col("school_id"), F.col("session_id")] + [
            expr.alias(name) for name, expr in (by or {}).items()
        ]
        per_session = (
            votes.where(F.col("session_id").isNotNull())
            .groupBy(*grouping)
            .agg(*label_counts(), F.count(F.lit(1)).alias("all_votes"), *(extra or []))
        )
    return per_session.join(fact_sessions(sessions, classes), SESSION_KEY, "inner")


def session_vote_totals(votes: DataFrame) -> DataFrame:
    """Per (school_id, session_id): the three exact-label counts and ``total_votes`` of all rows."""
    return per_session_counts(votes).withColumnRenamed("all_votes", "total_votes")
