"""Streams equal their batch twins after the input drains, across a stop and restart."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from compare import diff
from tallyspark.operators import reports as R
from tallyspark.plans import incremental
from tallyspark.reference_sql import reference_sql
from tallyspark.sources import schemas
from tallyspark.sources.tables import load_tables, read_table
from tallyspark.streaming import streams as ST
from tallyspark.streaming.changelog import read_latest

SQL = reference_sql()


def land_in_parts(df, folder: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files by a hash of its rows (test input)."""
    paths = []
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in range(parts):
        path = f"{folder}/part-{i}"
        df.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def drain(query):
    query.awaitTermination()


def run_in_two_goes(spark, table_df, schema, scratch, start):
    """Land half the files, run to the end, stop; land the rest and restart from the checkpoint."""
    staging = f"{scratch}/staging"
    land_in_parts(table_df, staging, 4)
    landing = f"{scratch}/landing"
    staged = spark.read.schema(schema)
    for i in range(2):
        staged.parquet(f"{staging}/part-{i}").write.mode("append").parquet(landing)
    drain(start(ST.file_stream(spark, landing, schema)))
    for i in range(2, 4):
        staged.parquet(f"{staging}/part-{i}").write.mode("append").parquet(landing)
    drain(start(ST.file_stream(spark, landing, schema)))


def test_ingest_votes_exactly_once(spark, tiny_dir, scratch):
    votes = read_table(spark, tiny_dir, "votes")
    out, ckpt = f"{scratch}/votes", f"{scratch}/ckpt"
    run_in_two_goes(spark, votes, schemas.VOTES, scratch, lambda s: ST.ingest_votes(s, out, ckpt))
    stored = spark.read.schema(schemas.VOTES).parquet(out)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, votes.collect()))


def test_session_tallies_survive_restart(spark, tiny_dir, scratch):
    log, ckpt = f"{scratch}/log", f"{scratch}/ckpt"
    agg_schema = []

    def start(stream):
        agg = ST.session_tallies(stream)
        agg_schema.append(agg.schema)
        return ST.to_changelog(agg, log, ckpt)

    run_in_two_goes(spark, read_table(spark, tiny_dir, "votes"), schemas.VOTES, scratch, start)
    got = read_latest(spark, log, agg_schema[0], ["school_id", "session_id"])
    assert diff(got, tiny_dir, SQL["stream_session_tallies"]) is None


def test_old_files_are_read_too(spark, tiny_dir, scratch):
    """A file dated a month back that lands after the first batch is stored like any other."""
    votes, landing = read_table(spark, tiny_dir, "votes"), Path(scratch, "landing")
    run = lambda: drain(ST.ingest_votes(ST.file_stream(spark, str(landing), schemas.VOTES), f"{scratch}/out", f"{scratch}/ckpt"))
    votes.where("vote_id % 2 = 0").write.parquet(str(landing))
    run()
    before = set(landing.glob("*.parquet"))
    votes.where("vote_id % 2 = 1").write.mode("append").parquet(str(landing))
    month_ago = time.time() - 30 * 86400
    for file in set(landing.glob("*.parquet")) - before:
        os.utime(file, (month_ago, month_ago))
    run()
    assert spark.read.parquet(f"{scratch}/out").count() == votes.count()


def test_vote_facts_replayed_batch_is_not_doubled(spark, tiny_dir, scratch):
    t = load_tables(spark, tiny_dir)
    out = f"{scratch}/facts"
    from tallyspark.streaming.changelog import write_batch

    facts = ST.stream_vote_facts(t.votes, t.sessions, t.classes)
    write_batch(facts, out, 0)
    write_batch(facts, out, 0)  # the same batch again after a failure
    assert ST.read_batch_files(spark, out, facts.schema).count() == facts.count()


def test_live_board_and_open_count_ignore_arrival_order(spark, small_dir, scratch):
    events = read_table(spark, small_dir, "poll_events")
    classes = read_table(spark, small_dir, "classes")
    log, ckpt = f"{scratch}/board", f"{scratch}/ckpt"
    schema = []

    def start(stream):
        state = ST.live_board_state(stream)
        schema.append(ST.board_rows(state, classes).schema)
        return ST.to_changelog(state, log, ckpt, prepare=lambda b: ST.board_rows(b, classes))

    run_in_two_goes(spark, events, schemas.POLL_EVENTS, scratch, start)
    board = read_latest(spark, log, schema[0], ["school_id", "session_id"]).where("active").drop("active")
    assert diff(board, small_dir, SQL["live_board_stream"]) is None

    log2, ckpt2 = f"{scratch}/open", f"{scratch}/ckpt2"
    life = []

    def start2(stream):
        state = ST.session_lifecycle(stream)
        life.append(state.schema)
        return ST.to_changelog(state, log2, ckpt2)

    run_in_two_goes(spark, events, schemas.POLL_EVENTS, f"{scratch}/second", start2)
    counts = ST.open_session_counts(read_latest(spark, log2, life[0], ["school_id", "session_id"]))
    assert diff(counts, small_dir, SQL["stream_open_session_count"]) is None


def test_incremental_refresh_in_batches_and_rerun(spark, tiny_dir, scratch):
    t = load_tables(spark, tiny_dir)
    store, ckpt = f"{scratch}/store", f"{scratch}/ckpt"

    def start(stream):
        incremental.refresh_daily_counts(spark, stream, t.sessions, t.classes, store, ckpt)

        class Done:
            def awaitTermination(self):
                return None

        return Done()

    run_in_two_goes(spark, t.votes, schemas.VOTES, scratch, start)
    first = sorted(map(tuple, incremental.stored_daily_counts(spark, store).collect()))
    want = sorted(map(tuple, R.daily_vote_counts(t.votes, t.sessions, t.classes).collect()))
    assert first == want
    incremental.refresh_daily_counts(
        spark, ST.file_stream(spark, f"{scratch}/landing", schemas.VOTES), t.sessions, t.classes, store, ckpt
    )
    assert sorted(map(tuple, incremental.stored_daily_counts(spark, store).collect())) == first


def test_replayed_batch_does_not_add_twice(spark, tiny_dir, scratch):
    t = load_tables(spark, tiny_dir)
    store = f"{scratch}/store"
    half = t.votes.where(F.col("vote_id") % 2 == 0)
    rest = t.votes.where(F.col("vote_id") % 2 == 1)
    incremental.merge_daily_batch(spark, half, t.sessions, t.classes, store, 0)
    incremental.merge_daily_batch(spark, rest, t.sessions, t.classes, store, 1)
    incremental.merge_daily_batch(spark, rest, t.sessions, t.classes, store, 1)  # replay after a failure
    got = sorted(map(tuple, incremental.stored_daily_counts(spark, store).collect()))
    assert got == sorted(map(tuple, R.daily_vote_counts(t.votes, t.sessions, t.classes).collect()))


def test_bases_bound_what_readers_scan(spark, tiny_dir, scratch):
    """Batches logged with a base every two batches read the same as a plain log."""
    from tallyspark.streaming import changelog

    t = load_tables(spark, tiny_dir)
    parts = [t.votes.where(F.pmod(F.col("vote_id"), F.lit(5)) == i) for i in range(5)]
    plain, based = f"{scratch}/plain", f"{scratch}/based"
    for i, part in enumerate(parts):
        incremental.merge_daily_batch(spark, part, t.sessions, t.classes, plain, i, base_every=None)
        incremental.merge_daily_batch(spark, part, t.sessions, t.classes, based, i, base_every=2)
    a = sorted(map(tuple, incremental.stored_daily_counts(spark, plain).collect()))
    b = sorted(map(tuple, incremental.stored_daily_counts(spark, based).collect()))
    want = sorted(map(tuple, R.daily_vote_counts(t.votes, t.sessions, t.classes).collect()))
    assert a == b == want
    scanned = changelog.read_log(spark, based, incremental.DAILY_COUNTS).select("batch").distinct().collect()
    assert sorted(r.batch for r in scanned) == [4]
    # Only the last base's folder is listed, so damage to older ones goes unnoticed.
    files = changelog.read_log(spark, based, incremental.DAILY_COUNTS).inputFiles()
    assert {f.split("since=")[1].split("/")[0] for f in files} == {"4"}


def test_live_board_runs_on_a_processing_time_trigger(spark, tiny_dir, scratch):
    events = read_table(spark, tiny_dir, "poll_events")
    classes = read_table(spark, tiny_dir, "classes")
    landing = f"{scratch}/landing"
    events.write.parquet(landing)
    state = ST.live_board_state(ST.file_stream(spark, landing, schemas.POLL_EVENTS))
    query = ST.to_changelog(
        state, f"{scratch}/board", f"{scratch}/ckpt", trigger={"processingTime": "1 second"},
        prepare=lambda b: ST.board_rows(b, classes), keys=["school_id", "session_id"],
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    board = read_latest(spark, f"{scratch}/board", ST.board_rows(state, classes).schema, ["school_id", "session_id"])
    assert diff(board.where("active").drop("active"), tiny_dir, SQL["live_board_stream"]) is None


def test_vote_arriving_before_its_open_counts(spark, scratch):
    from golden import ARR, ts

    classes = spark.createDataFrame([("a", 1, "5a", None)], schemas.CLASSES)
    # Lifecycle events made up for the test, landing in three files out of time order.
    first = [("a", 7, "vote", None, None, "Gut", ts("2024-03-04 07:51:00")),
             ("a", 7, "vote", None, None, "Gut", ts("2024-03-04 07:51:00")),
             ("a", 8, "close", None, None, None, ts("2024-03-04 09:00:00"))]
    second = [("a", 7, "open", 1, ARR, None, ts("2024-03-04 07:50:00")),
              ("a", 8, "open", 1, ARR, None, ts("2024-03-04 08:00:00")),
              ("a", 9, "vote", None, None, "Mittel", ts("2024-03-04 08:05:00"))]
    third = [("a", 7, "vote", None, None, "gut", ts("2024-03-04 07:52:00"))]
    landing, log, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"
    schema = []
    for rows in (first, second, third):
        spark.createDataFrame(rows, schemas.POLL_EVENTS).coalesce(1).write.mode("append").parquet(landing)
        state = ST.live_board_state(ST.file_stream(spark, landing, schemas.POLL_EVENTS))
        schema.append(ST.board_rows(state, classes).schema)
        ST.to_changelog(state, log, ckpt, prepare=lambda b: ST.board_rows(b, classes),
                        keys=["school_id", "session_id"]).awaitTermination()
    board = read_latest(spark, log, schema[0], ["school_id", "session_id"]).where("active").collect()
    assert [(r.session_id, r.gut_count, r.total_votes, r.since) for r in board] == [(7, 2, 3, "2024-03-04 07:50")]


def test_table_stream_reads_a_file_or_a_folder(spark, tiny_dir, scratch):
    votes = read_table(spark, tiny_dir, "votes")
    votes.write.parquet(f"{scratch}/votes.parquet")
    for folder in (tiny_dir, scratch):
        out = f"{scratch}/out-{len(folder)}"
        ST.ingest_votes(ST.table_stream(spark, folder, "votes", schemas.VOTES), out, f"{out}-ckpt").awaitTermination()
        assert spark.read.schema(schemas.VOTES).parquet(out).count() == votes.count()


def test_live_board_starts_with_its_refresh_and_keeps_skipped_times(spark, scratch):
    from golden import ARR, ts

    classes = spark.createDataFrame([("a", 1, "5a", None)], schemas.CLASSES)
    # An open event made up for the test, in the hour that the clock change skips in Berlin.
    events = spark.createDataFrame([("a", 7, "open", 1, ARR, None, ts("2024-03-31 02:30:00"))], schemas.POLL_EVENTS)
    events.write.parquet(f"{scratch}/landing")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        query = ST.start_live_board(spark, f"{scratch}/landing", classes, f"{scratch}/board", f"{scratch}/ckpt")
        assert "10 seconds" in ST.LIVE_REFRESH and query.isActive
        query.processAllAvailable()
        query.stop()
        schema = ST.board_rows(ST.live_board_state(events), classes).schema
        board = read_latest(spark, f"{scratch}/board", schema, ["school_id", "session_id"]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.since for r in board] == ["2024-03-31 02:30"]


def test_mood_alerts_in_any_order_and_withdrawn(spark, tiny_dir, scratch):
    """Events land shuffled and in two goes; a discard that arrives last withdraws its alert."""
    events = read_table(spark, tiny_dir, "poll_events")
    classes = read_table(spark, tiny_dir, "classes")
    out, ckpt = f"{scratch}/alerts", f"{scratch}/ckpt"
    start = lambda s: ST.start_mood_alerts(s, classes, out, ckpt, trigger={"availableNow": True}, min_votes=4)
    run_in_two_goes(spark, events, schemas.POLL_EVENTS, scratch, start)
    schema = ST.alert_rows(ST.alert_state(events), classes).schema
    alerts = lambda: read_latest(spark, out, schema, ["school_id", "session_id"]).where("active").drop("active")
    found = alerts().collect()
    assert len(found) >= 3
    sql = SQL["live_mood_alerts"].replace("votes_then >= 10", "votes_then >= 4")
    assert diff(alerts(), tiny_dir, sql) is None

    gone = found[0]
    discard = [(gone.school_id, gone.session_id, "discard", None, None, None, gone.alert_at)]
    spark.createDataFrame(discard, schemas.POLL_EVENTS).write.mode("append").parquet(f"{scratch}/landing")
    drain(start(ST.file_stream(spark, f"{scratch}/landing", schemas.POLL_EVENTS)))
    assert {(r.school_id, r.session_id) for r in alerts().collect()} == {(r.school_id, r.session_id) for r in found[1:]}


def test_sessions_expire_and_late_closes_win(spark, scratch):
    """Events made up for the test. A session expires when any other school's event is late enough."""
    at = lambda hour: datetime(2025, 7, 14) + timedelta(hours=hour)
    event = lambda school, session, kind, hour: (school, session, kind, 1 if kind == "open" else None, None, None, at(hour))
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/spans", f"{scratch}/ckpt"

    def after(*rows) -> dict:
        spark.createDataFrame(rows, schemas.POLL_EVENTS).write.mode("append").parquet(landing)
        spans = ST.session_spans(ST.file_stream(spark, landing, schemas.POLL_EVENTS))
        # Every second batch is a base, so bases are read too.
        drain(ST.to_changelog(spans, out, ckpt, keys=ST.SESSION_KEY, base_every=2))
        found = ST.ended_sessions(read_latest(spark, out, spans.schema, ST.SESSION_KEY))
        return {(r.school_id, r.session_id): (r.state, r.ended_at) for r in found.collect()}

    assert after(event("a", 1, "open", 8), event("a", 2, "open", 9), event("b", 1, "vote", 10)) == {
        ("a", 1): ("open", None), ("a", 2): ("open", None)
    }
    assert after(event("b", 1, "vote", 20)) == {("a", 1): ("expired", at(20)), ("a", 2): ("open", None)}
    assert after(event("a", 1, "close", 9), event("a", 1, "vote", 19)) == {("a", 1): ("closed", at(9)), ("a", 2): ("open", None)}
    assert after(event("a", 2, "discard", 30), event("a", 2, "close", 31)) == {("a", 1): ("closed", at(9)), ("a", 2): ("discarded", at(31))}
