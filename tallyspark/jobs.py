"""Ready-to-run jobs: each reads the poll tables from a folder and returns a DataFrame.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet file per table (``votes.parquet``, ``sessions.parquet``, ...), and
applies one operator with its standard parameters. Jobs that write take a
fresh run folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``). Streams, the incremental refresh and the live
merge keep their progress there in a folder of their own for each data
folder, so the next run goes on where the last one ended.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import maintenance as M
from tallyspark.operators import quality as Q
from tallyspark.operators import reports as R
from tallyspark.operators import sessions as S
from tallyspark.operators import timelines as TL
from tallyspark.operators import facts as FA
from tallyspark.operators.ordering import display_order
from tallyspark.plans import dashboard, extracts, incremental, moves, publishing, summaries
from tallyspark.functions.exprs import known_total
from tallyspark.plans.storage import cut_lineage, job_folder, run_folder
from tallyspark.sources import legacy
from tallyspark.sources.schemas import POLL_EVENTS, VOTES
from tallyspark.sources.tables import PollTables, load_tables, read_table, stored_columns
from tallyspark.sources.tenants import for_schools
from tallyspark.streaming import streams as ST
from tallyspark.streaming.changelog import read_latest

# Report window used by the scheduled date-filter job: the first term of
# school year 2024/25.
TERM_START = date(2024, 9, 1)
TERM_END = date(2025, 1, 31)


def _t(spark: SparkSession, data_dir: str) -> PollTables:
    return load_tables(spark, data_dir)


def _requested_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions named by close and discard requests: the ones a kiosk was showing."""
    return (
        read_table(spark, data_dir, "session_requests")
        .where(F.col("session_id").isNotNull())
        .select("school_id", "session_id")
    )


def _latest_start(sessions: DataFrame):
    """The latest recorded session start, as a scalar subquery."""
    return sessions.select(F.max("started_at")).scalar()


# ---------------------------------------------------------------- reports


def overall_kpis(spark, data_dir):
    """Headline counts, good and bad shares and session count per school, new and legacy data."""
    t = _t(spark, data_dir)
    return R.overall_kpis(t.votes, t.sessions, t.classes, t.session_logs)


def vote_facts(spark, data_dir):
    """One row per report fact: a vote of a session that is not discarded and whose class exists."""
    t = _t(spark, data_dir)
    return FA.vote_facts(t.votes, t.sessions, t.classes)


def closed_sessions(spark, data_dir):
    """Closed sessions with class name and vote counts."""
    t = _t(spark, data_dir)
    return S.closed_sessions(t.sessions, t.classes, t.votes)


def active_sessions(spark, data_dir):
    """Open sessions with class name (or the unknown-class label) and vote counts."""
    t = _t(spark, data_dir)
    return S.active_sessions(t.sessions, t.classes, t.votes)


def active_session_count(spark, data_dir):
    """Open sessions per school."""
    return S.active_session_count(read_table(spark, data_dir, "sessions"))


def session_vote_counts(spark, data_dir):
    """Label counts of the sessions named by close and discard requests."""
    return S.session_vote_counts(read_table(spark, data_dir, "votes"), _requested_sessions(spark, data_dir))


def session_info(spark, data_dir):
    """The sessions named by close and discard requests, in any state, with class name."""
    t = _t(spark, data_dir)
    return S.session_info(t.sessions, t.classes, _requested_sessions(spark, data_dir))


def class_status(spark, data_dir):
    """Every class with the open session carrying its name, that session's phase and votes."""
    t = _t(spark, data_dir)
    return S.class_status(t.classes, t.sessions, t.votes)


def class_list(spark, data_dir):
    """Classes with their position by name in code point order."""
    return S.class_list(read_table(spark, data_dir, "classes"))


def orphan_sessions(spark, data_dir):
    """Sessions whose class is gone, with state and vote rows."""
    t = _t(spark, data_dir)
    return S.orphan_sessions(t.sessions, t.classes, t.votes)


def stale_open_sessions(spark, data_dir):
    """Open sessions older than 12 hours at the latest recorded session start."""
    t = _t(spark, data_dir)
    return S.stale_open_sessions(t.sessions, t.classes, _latest_start(t.sessions), 12)


def classes_with_several_open(spark, data_dir):
    """Classes with two or more open sessions."""
    return S.classes_with_several_open(read_table(spark, data_dir, "sessions"))


def legacy_summary(spark, data_dir):
    """Legacy totals per school."""
    return R.legacy_summary(read_table(spark, data_dir, "session_logs"))


def legacy_rows(spark, data_dir):
    """Raw legacy rows of known schools."""
    return R.legacy_rows(read_table(spark, data_dir, "session_logs"))


def legacy_log_scan(spark, data_dir):
    """Legacy rows with calendar date and the legacy class label."""
    return legacy.legacy_log_scan(read_table(spark, data_dir, "session_logs"))


def school_filter(spark, data_dir):
    """All votes: the scheduled job names no tenant; see ``for_schools`` for a selection."""
    return for_schools(read_table(spark, data_dir, "votes"), None)


def _facts_report(fn):
    def job(spark, data_dir):
        t = _t(spark, data_dir)
        return fn(t.votes, t.sessions, t.classes)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _kpi_report(fn):
    def job(spark, data_dir):
        t = _t(spark, data_dir)
        return fn(t.votes, t.sessions, t.classes, t.session_logs)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


daily_vote_counts = _facts_report(R.daily_vote_counts)
phase_vote_counts = _facts_report(R.phase_vote_counts)
class_vote_counts = _facts_report(R.class_vote_counts)
class_totals = _facts_report(R.class_totals)
vote_date_bounds = _facts_report(R.vote_date_bounds)
filter_options = _facts_report(R.filter_options)
class_phase_selection = _facts_report(R.class_phase_selection)


def session_history(spark, data_dir):
    """Closed sessions of classes with facts and their counts, newest first within a school."""
    t = _t(spark, data_dir)
    return display_order(R.session_history(t.votes, t.sessions, t.classes), "session_history")


class_report = _facts_report(R.class_report)
daily_share_trend = _facts_report(R.daily_share_trend)
phase_report = _facts_report(R.phase_report)
vote_hour_profile = _facts_report(R.vote_hour_profile)
weekday_profile = _facts_report(R.weekday_profile)
top_bad_classes = _facts_report(R.top_bad_classes)
rolling_week_share = _facts_report(R.rolling_week_share)
mood_alert_days = _facts_report(R.mood_alert_days)
approx_voting_classes_per_month = _facts_report(R.approx_voting_classes_per_month)
vote_shares = _kpi_report(R.vote_shares)
school_ranking = _kpi_report(R.school_ranking)
legacy_vs_new = _kpi_report(R.legacy_vs_new)
monthly_trend_with_legacy = _kpi_report(R.monthly_trend_with_legacy)


def vote_date_filter(spark, data_dir):
    """Facts of the first term of school year 2024/25."""
    t = _t(spark, data_dir)
    return R.vote_date_filter(t.votes, t.sessions, t.classes, TERM_START, TERM_END)


def class_participation(spark, data_dir):
    """Per class name: closed sessions, their vote rows and votes per session."""
    t = _t(spark, data_dir)
    return R.class_participation(t.sessions, t.classes, t.votes)


def approx_session_size_quantiles(spark, data_dir):
    """Per school and phase: closed sessions and approximate median and p90 of their votes."""
    t = _t(spark, data_dir)
    return R.approx_session_size_quantiles(t.sessions, t.votes)


def data_quality_report(spark, data_dir):
    """Per school: vote rows that reports leave out or treat specially."""
    t = _t(spark, data_dir)
    return Q.data_quality_report(t.votes, t.sessions, t.classes)


def session_quality_report(spark, data_dir):
    """Per school: session rows with special states or values."""
    t = _t(spark, data_dir)
    return Q.session_quality_report(t.sessions, t.classes)


def class_name_conflicts(spark, data_dir):
    """Classes whose names differ only in outer spacing, case or Unicode form."""
    return Q.class_name_conflicts(read_table(spark, data_dir, "classes"))


def legacy_repeat_groups(spark, data_dir):
    """Legacy rows repeated in every value but the id."""
    return Q.legacy_repeat_groups(read_table(spark, data_dir, "session_logs"))


# ---------------------------------------------------------------- maintenance


def create_classes(spark, data_dir):
    """The next classes table after the create requests; writes it and the refusals."""
    t = _t(spark, data_dir)
    out = M.create_classes(t.classes, t.sessions, read_table(spark, data_dir, "class_requests"))
    return publishing.publish_outcome(spark, out, "classes", run_folder(spark, "create_classes"))


def delete_classes(spark, data_dir):
    """The next classes table after the delete requests; writes it and the refusals."""
    t = _t(spark, data_dir)
    out = M.delete_classes(t.classes, t.sessions, read_table(spark, data_dir, "class_requests"))
    return publishing.publish_outcome(spark, out, "classes", run_folder(spark, "delete_classes"))


def apply_class_requests(spark, data_dir):
    """The next classes table after all class requests; writes it and the refusals."""
    t = _t(spark, data_dir)
    out = M.apply_class_requests(t.classes, t.sessions, read_table(spark, data_dir, "class_requests"))
    return publishing.publish_outcome(spark, out, "classes", run_folder(spark, "apply_class_requests"))


def open_sessions(spark, data_dir):
    """The next sessions table after the open requests; writes it and the refusals."""
    t = _t(spark, data_dir)
    out = M.open_sessions(t.sessions, t.classes, read_table(spark, data_dir, "session_requests"))
    return publishing.publish_outcome(spark, out, "sessions", run_folder(spark, "open_sessions"))


def close_sessions(spark, data_dir):
    """The next sessions table after the close requests; writes it."""
    t = _t(spark, data_dir)
    out = M.close_sessions(t.sessions, read_table(spark, data_dir, "session_requests"))
    return publishing.publish_outcome(spark, out, "sessions", run_folder(spark, "close_sessions"))


def discard_sessions(spark, data_dir):
    """The next sessions table with votes left per session; writes sessions, then votes."""
    t = _t(spark, data_dir)
    out = M.discard_sessions(t.sessions, t.votes, read_table(spark, data_dir, "session_requests"))
    folder = run_folder(spark, "discard_sessions")
    next_sessions = publishing.publish_outcome(spark, out, "sessions", folder)
    next_votes = spark.read.schema(VOTES).parquet(f"{folder}/votes")
    return M.remaining_votes(next_sessions, next_votes)


def apply_session_requests(spark, data_dir):
    """The next sessions table after all session requests; writes sessions, then votes."""
    t, folder = _t(spark, data_dir), run_folder(spark, "apply_session_requests")
    out = M.apply_session_requests(
        t.sessions, t.classes, t.votes, read_table(spark, data_dir, "session_requests"),
        store=lambda judged: cut_lineage(spark, judged, f"{folder}/judged_opens"),
    )
    return publishing.publish_outcome(spark, out, "sessions", folder)


def replay_request_log(spark, data_dir):
    """Sessions after applying the request log one request at a time; writes them."""
    t = _t(spark, data_dir)
    out = M.replay_request_log(t.sessions, t.classes, read_table(spark, data_dir, "session_requests"))
    return publishing.publish_outcome(spark, out, "sessions", run_folder(spark, "replay_request_log"))


def append_votes(spark, data_dir):
    """Vote events appended as new votes; the stored files are read-only here, so the
    new rows go to a fresh folder that, with them, makes up the next votes table."""
    folder = run_folder(spark, "append_votes")
    incoming = M.vote_events(read_table(spark, data_dir, "poll_events"))
    return publishing.append_vote_rows(
        spark, read_table(spark, data_dir, "votes"), incoming, f"{folder}/votes", f"{folder}/staging"
    )


def merge_live_events(spark, data_dir):
    """Session rows made from the lifecycle events, merged into sessions and votes; a rerun adds no vote again."""
    return publishing.publish_live_merge(
        spark,
        read_table(spark, data_dir, "poll_events"),
        read_table(spark, data_dir, "sessions"),
        read_table(spark, data_dir, "votes"),
        job_folder(spark, "merge_live_events", data_dir),
        run_folder(spark, "merge_live_events"),
    )


def import_legacy_sheet(spark, data_dir):
    """The legacy sheet's rows appended to session_logs with new ids; fails if the sheet lacks a required column."""
    # The declared schema would fill a missing column with NULL.
    columns = stored_columns(spark, data_dir, "legacy_import")
    if columns is not None:
        legacy.check_sheet_columns(columns)
    folder = run_folder(spark, "import_legacy_sheet")
    return publishing.import_legacy_sheet(
        spark,
        read_table(spark, data_dir, "legacy_import"),
        read_table(spark, data_dir, "session_logs"),
        f"{folder}/session_logs",
        f"{folder}/staging",
    )


def validate_legacy_sheet(spark, data_dir):
    """Legacy sheet rows that break a rule; writes flagged and clean rows apart."""
    sheet = read_table(spark, data_dir, "legacy_import")
    return publishing.validate_sheet(spark, sheet, run_folder(spark, "validate_legacy_sheet"))


def conform_tables(spark, data_dir):
    """Kept and quarantined rows per core table; writes both sets."""
    return publishing.conform_tables(spark, data_dir, run_folder(spark, "conform_tables"))


# ---------------------------------------------------------------- whole-run plans


def dashboard_refresh(spark, data_dir):
    """Writes every dashboard table for all schools; returns the KPIs as written."""
    return dashboard.dashboard_refresh(spark, _t(spark, data_dir), run_folder(spark, "dashboard_refresh"))


def publish_school_extracts(spark, data_dir):
    """Writes each school's facts to its own folder; returns facts per school as read back."""
    return extracts.publish_school_extracts(spark, _t(spark, data_dir), run_folder(spark, "school_extracts"))


def publish_open_data(spark, data_dir):
    """Daily class results for outsiders, without groups of fewer than ten votes; written apart from all other tables."""
    return extracts.publish_open_data(spark, _t(spark, data_dir), run_folder(spark, "open_data"))


def incremental_daily_refresh(spark, data_dir):
    """Run the incremental refresh over the stored vote files (a first run processes them all)."""
    t = _t(spark, data_dir)
    folder = job_folder(spark, "daily_refresh", data_dir)
    votes = ST.table_stream(spark, data_dir, "votes", VOTES)
    incremental.refresh_daily_counts(spark, votes, t.sessions, t.classes, f"{folder}/store", f"{folder}/_checkpoint")
    return incremental.stored_daily_counts(spark, f"{folder}/store")


# ---------------------------------------------------------------- streams, run until no new file is left


def _drain(query) -> None:
    query.awaitTermination()


def ingest_votes_stream(spark, data_dir):
    """Votes stored exactly once by a file stream; returns the stored rows."""
    folder = job_folder(spark, "ingest_votes", data_dir)
    _drain(ST.ingest_votes(ST.table_stream(spark, data_dir, "votes", VOTES), f"{folder}/votes", f"{folder}/_checkpoint"))
    return spark.read.schema(VOTES).parquet(f"{folder}/votes")


def stream_session_tallies(spark, data_dir):
    """Running label counts per session from the vote stream."""
    folder = job_folder(spark, "session_tallies", data_dir)
    agg = ST.session_tallies(ST.table_stream(spark, data_dir, "votes", VOTES))
    keys = ["school_id", "session_id"]
    _drain(ST.to_changelog(agg, f"{folder}/log", f"{folder}/_checkpoint", keys=keys))
    return read_latest(spark, f"{folder}/log", agg.schema, keys)


def stream_school_kpis(spark, data_dir):
    """Running label counts per school from the vote stream joined to sessions and classes.

    Kept without streaming state: each micro-batch is counted per session,
    joined inside ``foreachBatch`` and merged into a change log.
    """
    t = _t(spark, data_dir)
    folder = job_folder(spark, "school_kpis", data_dir)
    keys = ["school_id"]
    _drain(
        ST.to_additive_changelog(
            ST.table_stream(spark, data_dir, "votes", VOTES),
            lambda batch: ST.batch_school_counts(batch, t.sessions, t.classes),
            keys,
            f"{folder}/log",
            f"{folder}/_checkpoint",
        )
    )
    schema = ST.batch_school_counts(t.votes, t.sessions, t.classes).schema
    return read_latest(spark, f"{folder}/log", schema, keys).withColumn("total_votes", known_total())


def stream_daily_counts(spark, data_dir):
    """Running fact counts per day and label from the vote stream, kept like the school counts."""
    t = _t(spark, data_dir)
    folder = job_folder(spark, "daily_counts", data_dir)
    keys = ["school_id", "date", "vote"]
    _drain(
        ST.to_additive_changelog(
            ST.table_stream(spark, data_dir, "votes", VOTES),
            lambda batch: ST.batch_daily_counts(batch, t.sessions, t.classes),
            keys,
            f"{folder}/log",
            f"{folder}/_checkpoint",
        )
    )
    schema = ST.batch_daily_counts(t.votes, t.sessions, t.classes).schema
    return read_latest(spark, f"{folder}/log", schema, keys)


def stream_vote_facts(spark, data_dir):
    """Report facts of the vote stream, stored exactly once; returns the stored rows.

    Each micro-batch is joined to sessions and classes inside ``foreachBatch``.
    """
    t = _t(spark, data_dir)
    folder = job_folder(spark, "vote_facts", data_dir)
    _drain(
        ST.to_batch_files(
            ST.table_stream(spark, data_dir, "votes", VOTES),
            lambda batch: ST.stream_vote_facts(batch, t.sessions, t.classes),
            f"{folder}/facts",
            f"{folder}/_checkpoint",
        )
    )
    schema = ST.stream_vote_facts(t.votes, t.sessions, t.classes).schema
    return ST.read_batch_files(spark, f"{folder}/facts", schema)


def stream_open_session_count(spark, data_dir):
    """Open sessions per school from the lifecycle event stream."""
    folder = job_folder(spark, "open_session_count", data_dir)
    state = ST.session_lifecycle(ST.table_stream(spark, data_dir, "poll_events", POLL_EVENTS))
    _drain(ST.to_changelog(state, f"{folder}/log", f"{folder}/_checkpoint", keys=["school_id", "session_id"]))
    latest = read_latest(spark, f"{folder}/log", state.schema, ["school_id", "session_id"])
    return ST.open_session_counts(latest)


def live_board_stream(spark, data_dir):
    """The live board of open sessions with running counts from the lifecycle event stream."""
    classes = read_table(spark, data_dir, "classes")
    folder = job_folder(spark, "live_board", data_dir)
    state = ST.live_board_state(ST.table_stream(spark, data_dir, "poll_events", POLL_EVENTS))
    _drain(
        ST.to_changelog(
            state,
            f"{folder}/log",
            f"{folder}/_checkpoint",
            prepare=lambda b: ST.board_rows(b, classes),
            keys=["school_id", "session_id"],
        )
    )
    board = ST.board_rows(state, classes)
    latest = read_latest(spark, f"{folder}/log", board.schema, ["school_id", "session_id"])
    return latest.where(F.col("active")).drop("active")


# ---------------------------------------------------------------- further reports


def session_duration_profile(spark, data_dir):
    """Per school and phase: closed session lengths in minutes."""
    return R.session_duration_profile(read_table(spark, data_dir, "sessions"))


late_vote_report = _facts_report(R.late_vote_report)
class_monthly_trend = _facts_report(R.class_monthly_trend)
phase_gap_by_class = _facts_report(R.phase_gap_by_class)


def class_participation_trend(spark, data_dir):
    """Per class name and school year: closed sessions and votes per session."""
    t = _t(spark, data_dir)
    return R.class_participation_trend(t.sessions, t.classes, t.votes)


def session_first_vote_delay(spark, data_dir):
    """Per school and phase: seconds from opening a session to its first vote."""
    t = _t(spark, data_dir)
    return R.session_first_vote_delay(t.sessions, t.votes)


def class_silence_report(spark, data_dir):
    """Classes without a closed session for five school days or more."""
    return S.class_silence_report(read_table(spark, data_dir, "classes"), read_table(spark, data_dir, "sessions"))


def tap_bursts(spark, data_dir):
    """Bursts of taps on one button within a session."""
    return Q.tap_bursts(read_table(spark, data_dir, "votes"), read_table(spark, data_dir, "sessions"))


# ---------------------------------------------------------------- moments and changes


dashboard_cube = _facts_report(R.dashboard_cube)
mood_shift_days = _facts_report(TL.mood_shift_days)


def peak_open_sessions(spark, data_dir):
    """Per school and day: the most sessions open at one moment."""
    return TL.peak_open_sessions(read_table(spark, data_dir, "sessions"))


def board_as_of(spark, data_dir):
    """The live board as it stood at 08:00 on every Monday."""
    t = _t(spark, data_dir)
    return TL.board_as_of(t.sessions, t.classes, t.votes)


def range_sketches(spark, data_dir):
    """Votes, rounds, voting classes and round sizes of the last 7, 30 and 365 days, from stored daily summaries."""
    return summaries.range_sketches(spark, _t(spark, data_dir), run_folder(spark, "range_sketches"))


def live_mood_alerts(spark, data_dir):
    """Sessions in which half of ten or more votes were bad at some moment, kept up to date from the event stream."""
    classes = read_table(spark, data_dir, "classes")
    folder = job_folder(spark, "mood_alerts", data_dir)
    events = ST.table_stream(spark, data_dir, "poll_events", POLL_EVENTS)
    _drain(ST.start_mood_alerts(events, classes, f"{folder}/log", f"{folder}/_checkpoint", trigger={"availableNow": True}))
    schema = ST.alert_rows(ST.alert_state(read_table(spark, data_dir, "poll_events")), classes).schema
    latest = read_latest(spark, f"{folder}/log", schema, ["school_id", "session_id"])
    return latest.where(F.col("active")).drop("active")


def expire_open_sessions(spark, data_dir):
    """Sessions of the event stream with their end; one left open for twelve hours has expired."""
    folder = job_folder(spark, "session_spans", data_dir)
    keys = ["school_id", "session_id"]
    spans = ST.session_spans(ST.table_stream(spark, data_dir, "poll_events", POLL_EVENTS))
    _drain(ST.to_changelog(spans, f"{folder}/log", f"{folder}/_checkpoint", keys=keys))
    return ST.ended_sessions(read_latest(spark, f"{folder}/log", spans.schema, keys))


# ---------------------------------------------------------------- moving rows between tables


def migrate_to_shared_tables(spark, data_dir):
    """Votes with old and new ids, after all tables were written with ids that are unique across schools."""
    return moves.migrate_to_shared_tables(spark, _t(spark, data_dir), run_folder(spark, "migrate_to_shared_tables"))


def archive_school_year(spark, data_dir):
    """Sessions closed before the school year 2024/25, moved to the per-session log; writes the next tables."""
    return moves.archive_school_year(spark, _t(spark, data_dir), run_folder(spark, "archive_school_year"))


def merge_duplicate_classes(spark, data_dir):
    """The next sessions after classes with the same name, but for spacing, case and Unicode form, became one."""
    t = _t(spark, data_dir)
    return moves.merge_duplicate_classes(spark, t.classes, t.sessions, run_folder(spark, "merge_duplicate_classes"))
