"""Structured Streaming versions of the kiosk, the live board and the report counts.

Every stream reads files with a declared schema and keeps its progress in a
checkpoint folder, so a stop and restart resumes without loss or repeats.
No watermark is set: the poll counts votes however late they arrive, so the
aggregation state (one small row per key) is kept for the life of the query.

Once the input has drained, each stream equals its batch twin.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.exprs import known_total, label_counts
from tallyspark.functions.labels import COUNT_COLUMNS, SCHLECHT, UNKNOWN_CLASS, VOTE_LABELS
from tallyspark.operators.facts import CLASS_KEY, SESSION_KEY, fact_counts, fact_sessions, vote_facts
from tallyspark.operators.reports import daily_vote_counts
from tallyspark.sources.schemas import POLL_EVENTS, VOTES
from tallyspark.streaming.changelog import BATCH, log_batch, read_latest, read_log, write_batch

# How often the live board refreshes by default: the kiosk screens re-read every 10 seconds.
LIVE_REFRESH = "10 seconds"


def file_stream(
    spark: SparkSession,
    source: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``source`` as a stream, read with a declared schema.

    No file is too old: by default Spark would leave out those dated a week
    before the newest one.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, **kw) -> DataFrame:
    """A stored table read as a file stream.

    A table kept as one file ``<name>.parquet`` is streamed from its folder
    with a file-name filter (a file stream needs a folder); a table kept as a
    folder is streamed from that folder, so files added later are picked up.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    stored = spark.read.schema(schema).parquet(path)
    row = stored.select("_metadata.file_name").first()
    # One row tells, however many files there are; only a table without rows needs its files listed.
    names = [row.file_name] if row else [f.rpartition("/")[2] for f in stored.inputFiles()]
    if names == [f"{name}.parquet"]:
        return file_stream(spark, data_dir, schema, f"{name}.parquet", **kw)
    return file_stream(spark, path, schema, **kw)


def vote_stream(spark: SparkSession, source: str, file_glob: str | None = None, **kw) -> DataFrame:
    return file_stream(spark, source, VOTES, file_glob, **kw)


def event_stream(spark: SparkSession, source: str, file_glob: str | None = None, **kw) -> DataFrame:
    return file_stream(spark, source, POLL_EVENTS, file_glob, **kw)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def to_changelog(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    prepare=None,
    keys: list[str] | None = None,
    base_every: int | None = 50,
) -> StreamingQuery:
    """Run an aggregating stream in update mode, logging each batch's changed rows.

    ``prepare`` may reshape a micro-batch (for example join a dimension
    table) before it is written. With ``keys`` given, every ``base_every``-th
    batch is written as a base (see :mod:`tallyspark.streaming.changelog`),
    so readers never scan more than that many batches.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        if keys:
            # A base reads the batch twice.
            rows = rows.persist()
            try:
                log_batch(batch.sparkSession, rows, path, batch_id, keys, base_every)
            finally:
                rows.unpersist()
        else:
            write_batch(rows, path, batch_id)

    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    return _trigger(writer, trigger).start()


def to_additive_changelog(
    stream: DataFrame,
    batch_counts,
    keys: list[str],
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    base_every: int | None = 50,
) -> StreamingQuery:
    """Keep additive counts without streaming state: each micro-batch is merged into a change log.

    ``batch_counts(batch)`` turns one micro-batch into count rows per key. The
    stored counts of the keys it touches (as of before the batch) are added
    and the sums logged for the batch, so a replayed batch gives the same
    state. Inside ``foreachBatch`` adaptive execution applies, so joins to
    large stored tables are planned on measured sizes.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch's counts feed both the key lookup and the merge; keep them
        # for the length of this batch so the micro-batch is read once.
        delta = batch_counts(batch).persist()
        try:
            values = [c for c in delta.columns if c not in keys]
            before = read_latest(spark, path, delta.schema, keys, before_batch=batch_id, only_keys=delta)
            merged = (
                before.unionByName(delta)
                .groupBy(*keys)
                .agg(*[F.sum(c).cast("bigint").alias(c) for c in values])
            )
            log_batch(spark, merged, path, batch_id, keys, base_every)
        finally:
            delta.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _trigger(writer, trigger).start()


def to_batch_files(
    stream: DataFrame, transform, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append ``transform(batch)`` of every micro-batch under ``batch=<id>``, exactly once.

    A replayed batch overwrites its own folder. The transform runs inside
    ``foreachBatch``, so its joins are planned by adaptive execution on
    measured sizes. Read the result with :func:`read_batch_files`.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch), path, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _trigger(writer, trigger).start()


def read_batch_files(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written by :func:`to_batch_files`, without the batch column."""
    return read_log(spark, path, schema).drop(BATCH)


def to_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's log makes it exactly once."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


# ---------------------------------------------------------------- votes


def ingest_votes(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store every arriving vote unchanged: no label check, no de-duplication, nothing dropped."""
    return to_files(stream, table, checkpoint, trigger)


def session_tallies(stream: DataFrame) -> DataFrame:
    """Running label counts per session; state is ignored, repeated taps each count."""
    return (
        stream.where(F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(*label_counts())
        .withColumn("total_votes", known_total())
    )


def batch_school_counts(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per-school label counts of the facts among some votes (one micro-batch).

    Votes are counted per session before the join to sessions and classes.
    ``total_votes`` is added when reading, as the sum of the three.
    """
    return fact_counts(votes, sessions, classes).groupBy("school_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    )


def batch_daily_counts(votes: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Per (school, day, label) fact counts among some votes (one micro-batch)."""
    return daily_vote_counts(votes, sessions, classes).withColumn("vote_count", F.col("vote_count").cast("bigint"))


def stream_vote_facts(stream: DataFrame, sessions: DataFrame, classes: DataFrame) -> DataFrame:
    """Report facts of arriving votes, for appending to a facts folder."""
    return vote_facts(stream, sessions, classes)


# ---------------------------------------------------------------- lifecycle events


def session_lifecycle(events: DataFrame) -> DataFrame:
    """Per session: whether it was opened and whether it was closed or discarded."""
    kind = F.col("kind")
    return (
        events.where(kind.isin("open", "close", "discard"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.bool_or(kind == "open").alias("opened"),
            F.bool_or(kind.isin("close", "discard")).alias("ended"),
        )
    )


def open_session_counts(lifecycle: DataFrame) -> DataFrame:
    """Open sessions per school with at least one opened session."""
    return (
        lifecycle.where(F.col("opened"))
        .groupBy("school_id")
        .agg(F.count_if(~F.col("ended")).alias("open_sessions"))
    )


def live_board_state(events: DataFrame) -> DataFrame:
    """Per session: opening attributes, whether it ended, and running vote counts.

    Every value is an order-independent aggregate, so votes arriving before
    their open event count and arrival order never changes the result.
    """
    kind = F.col("kind")
    is_vote = kind == "vote"
    return events.groupBy(*SESSION_KEY).agg(
        F.min(F.when(kind == "open", F.struct("event_time", "class_id", "phase"))).alias("opening"),
        F.bool_or(kind.isin("close", "discard")).alias("ended"),
        *[
            F.count_if(is_vote & (F.col("vote") == F.lit(lbl))).alias(c)
            for lbl, c in zip(VOTE_LABELS, COUNT_COLUMNS)
        ],
        F.count_if(is_vote).alias("total_votes"),
    )


def board_rows(state: DataFrame, classes: DataFrame) -> DataFrame:
    """Board rows for changed sessions, with ``active`` false once a session leaves the board."""
    names = classes.select("school_id", "class_id", "class_name")
    return (
        state.select(
            *SESSION_KEY,
            F.col("opening.class_id").alias("class_id"),
            F.col("opening.phase").alias("phase"),
            F.col("opening.event_time").alias("started_at"),
            *COUNT_COLUMNS,
            "total_votes",
            (F.col("opening").isNotNull() & ~F.col("ended")).alias("active"),
        )
        .join(names, CLASS_KEY, "left")
        .select(
            "school_id",
            "session_id",
            "class_id",
            "phase",
            "started_at",
            # Cut from the text: formatting would shift times that a clock change skips.
            F.substring(F.col("started_at").cast("string"), 1, 16).alias("since"),
            F.coalesce(F.nullif(F.col("class_name"), F.lit("")), F.lit(UNKNOWN_CLASS)).alias("class_name"),
            *COUNT_COLUMNS,
            "total_votes",
            "active",
        )
    )


def start_live_board(
    spark: SparkSession, events: str, classes: DataFrame, path: str, checkpoint: str, refresh: str = LIVE_REFRESH
) -> StreamingQuery:
    """Keep the live board of the events arriving in ``events`` up to date until stopped.

    The board is read with :func:`tallyspark.streaming.changelog.read_latest`,
    keyed by school and session.
    """
    return to_changelog(
        live_board_state(event_stream(spark, events)), path, checkpoint, trigger={"processingTime": refresh},
        prepare=lambda batch: board_rows(batch, classes), keys=SESSION_KEY,
    )


def alert_state(events: DataFrame) -> DataFrame:
    """Per session: its first opening, whether it was discarded, and the time of each counted vote and whether it is bad.

    The tally's history is kept, not only its sums, as a late vote can change when a share was first reached.
    """
    kind = F.col("kind")
    counted = (kind == "vote") & F.col("vote").isin(*VOTE_LABELS)
    return events.groupBy(*SESSION_KEY).agg(
        F.min(F.when(kind == "open", F.struct("event_time", F.col("class_id").isNull().alias("no_class"), "class_id"))).alias("opening"),
        F.bool_or(kind == "discard").alias("discarded"),
        F.collect_list(F.when(counted, F.struct(F.col("event_time").alias("at"), (F.col("vote") == SCHLECHT).cast("bigint").alias("bad")))).alias("taps"),
    )


def first_alert(taps: Column, min_votes: int, min_share: float) -> Column:
    """The earliest moment at which enough of at least ``min_votes`` votes were bad: at, votes, bad; NULL if none.

    Votes of the same time count together.
    """
    tally = lambda acc: F.struct(acc["at"].alias("at"), acc["votes"].alias("votes"), acc["bad"].alias("bad"))
    reached = lambda acc: F.when((acc["votes"] >= min_votes) & (acc["bad"] * 100 >= acc["votes"] * min_share), tally(acc))
    step = lambda at, votes, bad, alert: F.struct(at.alias("at"), votes.alias("votes"), bad.alias("bad"), alert.alias("alert"))
    zero, no_time = F.lit(0).cast("bigint"), F.lit(None).cast("timestamp_ntz")
    none = F.lit(None).cast("struct<at:timestamp_ntz,votes:bigint,bad:bigint>")
    return F.aggregate(
        F.array_sort(taps),
        step(no_time, zero, zero, none),
        lambda acc, tap: step(
            tap["at"], acc["votes"] + 1, acc["bad"] + tap["bad"], F.coalesce(acc["alert"], F.when(tap["at"] > acc["at"], reached(acc)))
        ),
        lambda acc: F.coalesce(acc["alert"], reached(acc)),
    )


def alert_rows(state: DataFrame, classes: DataFrame, min_votes: int = 10, min_share: float = 50) -> DataFrame:
    """Alerts of changed sessions; ``active`` is false where a discard withdrew one or none is due."""
    return (
        state.withColumn("alert", first_alert(F.col("taps"), min_votes, min_share))
        .withColumn("class_id", F.col("opening.class_id"))
        .join(classes.select(*CLASS_KEY, "class_name"), CLASS_KEY, "left")
        .select(
            *SESSION_KEY,
            "class_id",
            F.coalesce(F.nullif(F.col("class_name"), F.lit("")), F.lit(UNKNOWN_CLASS)).alias("class_name"),
            F.col("alert.at").alias("alert_at"),
            F.col("alert.votes").alias("votes_then"),
            F.col("alert.bad").alias("schlecht_then"),
            (F.col("opening").isNotNull() & ~F.col("discarded") & F.col("alert").isNotNull()).alias("active"),
        )
    )


def start_mood_alerts(
    stream: DataFrame, classes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, **limits
) -> StreamingQuery:
    """Keep the alerts of a lifecycle event stream; refreshed every ten seconds if no trigger is given.

    They are read with :func:`tallyspark.streaming.changelog.read_latest`; rows with ``active`` false are no alerts.
    """
    return to_changelog(
        alert_state(stream), path, checkpoint, trigger=trigger or {"processingTime": LIVE_REFRESH},
        prepare=lambda batch: alert_rows(batch, classes, **limits), keys=SESSION_KEY,
    )


# The row of the session log that holds the latest event time of all schools; no session has a negative id.
CLOCK_SESSION = -1


def session_spans(events: DataFrame) -> DataFrame:
    """Per session: first opening, last close or discard, whether it was discarded. One more row holds the latest event time of all.

    That row lets a session expire although no event of its own arrives.
    """
    kind = F.col("kind")
    clock = F.struct(F.lit("").alias("school_id"), F.lit(CLOCK_SESSION).cast("bigint").alias("session_id"), F.lit("clock").alias("kind"), "event_time")
    both = events.select(F.explode(F.array(F.struct("school_id", "session_id", "kind", "event_time"), clock)).alias("e")).select("e.*")
    return both.groupBy(*SESSION_KEY).agg(
        F.min(F.when(kind == "open", F.col("event_time"))).alias("started_at"),
        F.max(F.when(kind.isin("close", "discard"), F.col("event_time"))).alias("ended_at"),
        F.bool_or(kind == "discard").alias("discarded"),
        F.max(F.when(kind == "clock", F.col("event_time"))).alias("clock"),
    )


def ended_sessions(spans: DataFrame, max_open: timedelta = timedelta(hours=12)) -> DataFrame:
    """Opened sessions with their end and state: discarded, closed, expired (open for ``max_open``) or open.

    A close or discard counts however late it arrives, so it also corrects an expiry.
    """
    now = spans.where(F.col("session_id") == CLOCK_SESSION).select(F.max("clock")).scalar()
    limit = F.col("started_at") + F.lit(max_open)
    expired = F.col("ended_at").isNull() & (limit <= now)
    return spans.where(F.col("started_at").isNotNull()).select(
        *SESSION_KEY,
        "started_at",
        F.when(expired, limit).otherwise(F.col("ended_at")).alias("ended_at"),
        F.when(F.col("discarded"), F.lit("discarded")).when(F.col("ended_at").isNotNull(), F.lit("closed"))
        .when(expired, F.lit("expired")).otherwise(F.lit("open")).alias("state"),
    )
