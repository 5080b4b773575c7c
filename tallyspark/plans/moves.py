"""Jobs that move rows between the stored tables: to shared ids, into the archive, to merged classes.

Each writes the next tables to a new folder. Ids are fixed by writing them
once, before anything refers to them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.exprs import is_closed
from tallyspark.functions.labels import COUNT_COLUMNS
from tallyspark.operators.facts import CLASS_KEY, SESSION_KEY, per_session_counts
from tallyspark.operators.quality import normalized_name
from tallyspark.plans.storage import cut_lineage, read_written, write_table
from tallyspark.sources.schemas import CLASSES, SESSIONS, VOTES
from tallyspark.sources.tables import PollTables

FIRST_ARCHIVE_CUT = date(2024, 8, 1)


def _new_id():
    """A positive number that no other row of the table gets, assigned inside each task."""
    return F.monotonically_increasing_id() + F.lit(1)


def migrate_to_shared_tables(spark: SparkSession, t: PollTables, out_dir: str) -> DataFrame:
    """Write all tables with ids that are unique across schools; return the votes with old and new ids.

    References follow their rows. One that is NULL or finds no row becomes
    NULL, as the shared layout enforces references. The written votes keep
    their old ids and class in further columns, so that the move can be
    traced; a reader with the declared schema does not see them.
    """
    classes = cut_lineage(spark, t.classes.withColumn("new_id", _new_id()), f"{out_dir}/ids/classes")
    class_ids = classes.groupBy(*CLASS_KEY).agg(F.min("new_id").alias("new_class_id"))
    sessions = cut_lineage(
        spark, t.sessions.join(class_ids, CLASS_KEY, "left").withColumn("new_id", _new_id()), f"{out_dir}/ids/sessions"
    )
    renamed = lambda df, schema, **ids: df.select(*[ids.get(f.name, F.col(f.name)).alias(f.name) for f in schema])
    write_table(renamed(classes, CLASSES, class_id=F.col("new_id")), f"{out_dir}/classes")
    write_table(renamed(sessions, SESSIONS, session_id=F.col("new_id"), class_id=F.col("new_class_id")), f"{out_dir}/sessions")
    write_table(t.session_logs, f"{out_dir}/session_logs")
    # Of rows that share a key, votes follow the first.
    session_ids = sessions.groupBy(*SESSION_KEY).agg(F.min(F.struct("new_id", "new_class_id")).alias("to"))
    votes = t.votes.join(session_ids, SESSION_KEY, "left").select(
        "school_id", F.col("vote_id").alias("old_vote_id"), F.col("session_id").alias("old_session_id"),
        _new_id().alias("vote_id"), F.col("to.new_id").alias("session_id"), F.col("to.new_class_id").alias("class_id"),
        "vote", "voted_at",
    )
    return cut_lineage(spark, votes, f"{out_dir}/votes")


def archive_school_year(spark: SparkSession, t: PollTables, out_dir: str, before: date = FIRST_ARCHIVE_CUT) -> DataFrame:
    """Move closed sessions that started before a date into the per-session log; return them with their log rows.

    Only sessions of existing classes move: the votes of others are in no
    report, so a log row would add them. Appends to ``out_dir``/session_logs
    and writes the next sessions, then the next votes. Every school's totals
    over old and new data stay the same, and a second run finds nothing.
    """
    old = t.sessions.where(is_closed() & (F.col("started_at") < F.lit(before).cast("timestamp_ntz")))
    old = old.join(t.classes.select(*CLASS_KEY), CLASS_KEY, "left_semi")
    last = t.session_logs.select(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    archived = old.join(per_session_counts(t.votes), SESSION_KEY, "left").select(
        *SESSION_KEY, (last + _new_id()).alias("log_id"), F.col("started_at").alias("logged_at"), "phase",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNT_COLUMNS],
    )
    archived = cut_lineage(spark, archived, f"{out_dir}/archived")
    gone = archived.select(*SESSION_KEY)
    write_table(archived.drop("session_id"), f"{out_dir}/session_logs")
    write_table(t.sessions.join(gone, SESSION_KEY, "left_anti").select(*SESSIONS.names), f"{out_dir}/sessions")
    write_table(t.votes.join(gone, SESSION_KEY, "left_anti").select(*VOTES.names), f"{out_dir}/votes")
    return archived


def merge_duplicate_classes(spark: SparkSession, classes: DataFrame, sessions: DataFrame, out_dir: str) -> DataFrame:
    """Merge classes of a school whose names differ only in outer spacing, case or Unicode form; return the next sessions.

    The class with the smallest id stays as it is, and the sessions of the
    others go to it. Also writes the next classes, and ``replaced``: each
    removed class with the one that stands in for it. Blank names are never merged.
    """
    named = classes.withColumn("norm_name", normalized_name("class_name")).where(F.col("norm_name") != "")
    kept = named.groupBy("school_id", "norm_name").agg(F.min(F.struct("class_id", "class_name")).alias("kept"))
    replaced = named.join(kept, ["school_id", "norm_name"]).where(F.col("class_id") != F.col("kept.class_id")).select(
        *CLASS_KEY, "class_name", F.col("kept.class_id").alias("kept_class_id"), F.col("kept.class_name").alias("kept_class_name")
    )
    replaced = cut_lineage(spark, replaced, f"{out_dir}/replaced")
    moved = replaced.select(*CLASS_KEY, "kept_class_id").distinct()
    next_sessions = sessions.join(moved, CLASS_KEY, "left").withColumn("class_id", F.coalesce("kept_class_id", "class_id"))
    write_table(next_sessions.select(*SESSIONS.names), f"{out_dir}/sessions")
    write_table(classes.join(moved, CLASS_KEY, "left_anti").select(*CLASSES.names), f"{out_dir}/classes")
    return read_written(spark, f"{out_dir}/sessions", "sessions")
