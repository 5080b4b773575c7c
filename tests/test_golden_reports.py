"""Reports on the hand-made data set; all expected rows were worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from golden import ARR, DEP, golden_tables, ts
from tallyspark.operators import quality as Q
from tallyspark.operators import reports as R
from tallyspark.operators import sessions as S
from tallyspark.sources import legacy, schemas

MON, TUE, WED, THU = (date(2024, 3, d) for d in (4, 5, 6, 7))


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def rows(df, *drop):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=str)


def same(got, want):
    assert got == sorted(want, key=str)


def test_phase_report(t):
    same(rows(R.phase_report(t.votes, t.sessions, t.classes)), [
        ("a", ARR, 3, 2, 1, 6, 50.0, 16.7), ("a", DEP, 1, 0, 1, 2, 50.0, 50.0), ("b", ARR, 0, 0, 1, 1, 0.0, 100.0)])


def test_vote_hour_profile(t):
    same(rows(R.vote_hour_profile(t.votes, t.sessions, t.classes)), [
        ("a", 0, 0, 0, 1, 1), ("a", 7, 2, 2, 1, 5), ("a", 8, 1, 0, 0, 1), ("a", 13, 1, 0, 0, 2), ("b", 7, 0, 0, 1, 1)])


def test_weekday_profile(t):
    same(rows(R.weekday_profile(t.votes, t.sessions, t.classes)), [
        ("a", ARR, 1, 2, 1, 1, 4, 25.0), ("a", ARR, 2, 0, 1, 0, 1, 0.0), ("a", ARR, 4, 1, 0, 0, 1, 0.0),
        ("a", DEP, 1, 1, 0, 0, 1, 0.0), ("a", DEP, 3, 0, 0, 1, 1, 100.0), ("b", ARR, 1, 0, 0, 1, 1, 100.0)])


def test_daily_share_trend(t):
    same(rows(R.daily_share_trend(t.votes, t.sessions, t.classes)), [
        ("a", MON, 3, 1, 1, 1, 5, 60.0, 20.0), ("a", TUE, 0, 1, 0, 0, 1, 0.0, 0.0), ("a", WED, 0, 0, 1, 0, 1, 0.0, 100.0),
        ("a", THU, 1, 0, 0, 0, 1, 100.0, 0.0), ("b", MON, 0, 0, 1, 0, 1, 0.0, 100.0)])


def test_rolling_week_share(t):
    same(rows(R.rolling_week_share(t.votes, t.sessions, t.classes)), [
        ("a", MON, 5, 60.0, 20.0), ("a", TUE, 6, 50.0, 16.7), ("a", WED, 7, 42.9, 28.6), ("a", THU, 8, 50.0, 25.0), ("b", MON, 1, 0.0, 100.0)])


def test_ranking_and_legacy(t):
    # School a: 4 + 1 good of 8 + 8 votes, 31.25 %, which rounds to the even 31.2. School c has no votes.
    same(rows(R.school_ranking(t.votes, t.sessions, t.classes, t.session_logs)), [("a", 16, 31.2, 1), ("b", 1, 0.0, 2)])
    same(rows(legacy.legacy_log_scan(t.session_logs).select("log_id", "date")), [(1, date(2023, 11, 6)), (2, date(2023, 11, 7)), (3, date(2023, 11, 6))])
    assert Q.legacy_repeat_groups(t.session_logs).count() == 0


def test_class_monthly_trend_and_phase_gap(t):
    march = date(2024, 3, 1)
    same(rows(R.class_monthly_trend(t.votes, t.sessions, t.classes)), [
        ("a", "5a", march, 4, 1, 1, 6, 66.7, 16.7), ("a", "10b", march, 0, 1, 1, 2, 0.0, 50.0), ("b", "5a", march, 0, 0, 1, 1, 0.0, 100.0)])
    # Class 5a of school a: 1 bad of 5 on arrival, none of 1 going home.
    got = {(r.school_id, r.class_name): (r.arrival_votes, r.home_votes, r.arrival_pct_schlecht, r.home_pct_schlecht) for r in R.phase_gap_by_class(t.votes, t.sessions, t.classes).collect()}
    assert got["a", "5a"] == (5, 1, 20.0, 0.0) and got["a", "10b"] == (1, 1, 0.0, 100.0)


def test_sessions_to_clean_up(t):
    same(rows(S.orphan_sessions(t.sessions, t.classes, t.votes)), [("a", 7, 9, "closed", 1), ("a", 8, 9, "open", 0)])
    same(rows(S.classes_with_several_open(t.sessions)), [("a", 2, 2, ts("2024-03-05 07:50:00"), ts("2024-03-05 23:50:00"), 3)])
    stale = S.stale_open_sessions(t.sessions, t.classes, ts("2024-03-06 12:00:00"))
    same(rows(stale.select("session_id", "class_name", "age_hours")), [(3, "10b", 28), (4, "10b", 12)])


def test_quality_reports(t):
    # Columns: all, odd label, no session, deleted class, discarded, unknown state, after the end, no time.
    same(rows(Q.data_quality_report(t.votes, t.sessions, t.classes)), [("a", 11, 1, 0, 1, 1, 0, 2, 0), ("b", 1, 0, 0, 0, 0, 0, 0, 0)])


def test_class_silence(spark, t):
    # School days of a: Monday (1, 2), Tuesday (5), Wednesday (7, of a deleted class), Thursday (9).
    same(rows(S.class_silence_report(t.classes, t.sessions, min_days=2)), [
        ("a", 1, "5a", MON, 3), ("a", 2, "10b", None, 4), ("a", 3, "Ö-Kurs", TUE, 2)])
    assert S.class_silence_report(t.classes, t.sessions).count() == 0


def test_tap_bursts(spark, t):
    # Taps made up for the test: two runs of good votes with a bad one inside, in a session of school a.
    at = lambda s: ts(f"2024-03-04 07:55:{s}")
    taps = [("Gut", "00"), ("Gut", "02"), ("Schlecht", "03"), ("Gut", "04.500000"), ("Gut", "07.100000"), ("Gut", "08"), ("Gut", "08")]
    votes = [("a", 100 + i, 1, v, at(s)) for i, (v, s) in enumerate(taps)] + [("a", 200, 1, "Gut", None)]
    votes += [("a", 300 + i, 6, "Gut", at("00")) for i in range(9)]  # a discarded session
    got = Q.tap_bursts(spark.createDataFrame(votes, schemas.VOTES), t.sessions, min_taps=3)
    same(rows(got), [("a", 1, "Gut", at("00"), at("04.500000"), 3, 8), ("a", 1, "Gut", at("07.100000"), at("08"), 3, 8)])


def test_lengths_ignore_clock_changes(spark, t):
    row = [("a", 1, 1, ARR, ts("2024-03-31 01:30:00"), None, False)]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        stale = S.stale_open_sessions(spark.createDataFrame(row, schemas.SESSIONS), t.classes, ts("2024-03-31 14:30:00")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.age_hours for r in stale] == [13]
