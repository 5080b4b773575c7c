"""Incremental refresh of the stored daily vote counts.

Each run reads only vote files it has not processed (the file stream's
checkpoint remembers them), counts their facts per (school, day, label),
adds the stored counts of those keys and logs the merged rows (see
:mod:`tallyspark.streaming.changelog`). Only touched days are rewritten, and
a batch replayed after a failure reads the state from before itself, so it
never adds twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tallyspark.operators.reports import daily_vote_counts
from tallyspark.streaming.changelog import log_batch, read_latest

DAILY_COUNTS = StructType(
    [
        StructField("school_id", StringType()),
        StructField("date", DateType()),
        StructField("vote", StringType()),
        StructField("vote_count", LongType()),
    ]
)
DAILY_KEY = ["school_id", "date", "vote"]


def merge_daily_batch(
    spark: SparkSession,
    new_votes: DataFrame,
    sessions: DataFrame,
    classes: DataFrame,
    store: str,
    batch_id: int,
    base_every: int | None = 50,
) -> None:
    """Fold one batch of new votes into the stored counts (a full base every ``base_every`` batches)."""
    # The batch's counts feed both the key lookup and the merge; keep them for
    # the length of this batch so the new votes are read once.
    delta = daily_vote_counts(new_votes, sessions, classes).persist()
    try:
        touched = read_latest(spark, store, DAILY_COUNTS, DAILY_KEY, before_batch=batch_id, only_keys=delta)
        merged = (
            touched.unionByName(delta)
            .groupBy(*DAILY_KEY)
            .agg(F.sum("vote_count").cast("bigint").alias("vote_count"))
        )
        log_batch(spark, merged, store, batch_id, DAILY_KEY, base_every)
    finally:
        delta.unpersist()


def refresh_daily_counts(
    spark: SparkSession,
    vote_files: DataFrame,
    sessions: DataFrame,
    classes: DataFrame,
    store: str,
    checkpoint: str,
) -> None:
    """Process the vote files not seen before and merge their counts; waits until done.

    ``vote_files`` is a file stream of votes (see
    :func:`tallyspark.streaming.streams.vote_stream`). A run with no new
    files starts no batch and changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_daily_batch(spark, batch, sessions, classes, store, batch_id)

    query = (
        vote_files.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_daily_counts(spark: SparkSession, store: str) -> DataFrame:
    return read_latest(spark, store, DAILY_COUNTS, DAILY_KEY)
