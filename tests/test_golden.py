"""Reports on the hand-made data set, against results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from golden import ARR, DEP, golden_tables, ts
from tallyspark.operators import facts as FA
from tallyspark.operators import reports as R
from tallyspark.operators import sessions as S


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_vote_facts_drop_discarded_and_deleted(t):
    got = rows(FA.vote_facts(t.votes, t.sessions, t.classes), "school_id", "vote_id")
    assert got == [("a", i) for i in (1, 2, 3, 4, 5, 6, 7, 8, 11)] + [("b", 1)]


def test_vote_facts_date_and_hour(t):
    f = {r.vote_id: r for r in FA.vote_facts(t.votes, t.sessions, t.classes).where("school_id = 'a'").collect()}
    assert f[8].date == date(2024, 3, 6) and f[8].hour == 0
    assert f[8].session_start.day == 5


def test_session_info(spark, t):
    req = spark.createDataFrame([("a", 6), ("a", 7), ("a", 99), ("a", 6)], "school_id string, session_id bigint")
    got = rows(S.session_info(t.sessions, t.classes, req), "session_id", "class_name")
    assert got == [(6, "5a"), (7, None)]


def test_class_status_oldest_open_session_wins(t):
    got = rows(S.class_status(t.classes, t.sessions, t.votes), "school_id", "class_id", "is_active", "phase", "total_votes")
    assert got == [
        ("a", 1, False, None, None),
        ("a", 2, True, ARR, 1),
        ("a", 3, False, None, None),
        ("a", 4, False, None, None),
        ("b", 1, False, None, None),
    ]


def test_session_vote_counts(spark, t):
    req = spark.createDataFrame([("a", 2), ("a", 6), ("a", 5), ("a", 99)], "school_id string, session_id bigint")
    got = rows(S.session_vote_counts(t.votes, req), "session_id", "gut_count", "mittel_count", "schlecht_count", "total_votes")
    assert got == [(2, 1, 0, 0, 1), (5, 0, 0, 0, 0), (6, 1, 0, 0, 1), (99, 0, 0, 0, 0)]


def test_active_sessions_newest_first(t):
    df = S.active_sessions(t.sessions, t.classes, t.votes).where("school_id = 'a'").orderBy("started_at", ascending=False)
    got = [(r.session_id, r.class_name, r.gut_count, r.mittel_count, r.schlecht_count) for r in df.collect()]
    assert got == [(8, "Unbekannte Klasse", 0, 0, 0), (4, "10b", 0, 0, 1), (3, "10b", 0, 1, 0)]


def test_closed_sessions_two_totals(t):
    df = S.closed_sessions(t.sessions, t.classes, t.votes).where("school_id = 'a'").orderBy("started_at", ascending=False)
    got = [(r.session_id, r.class_name, r.gut_count, r.mittel_count, r.schlecht_count, r.total_votes) for r in df.collect()]
    assert got == [
        (9, "5a", 1, 0, 0, 1),
        (7, None, 0, 0, 1, 1),
        (5, "Ö-Kurs", 0, 0, 0, 0),
        (2, "5a", 1, 0, 0, 2),
        (1, "5a", 2, 1, 1, 4),
    ]


def test_active_session_count(t):
    assert rows(S.active_session_count(t.sessions), "school_id", "open_sessions") == [("a", 3), ("b", 0)]


def test_overall_kpis(t):
    got = rows(
        R.overall_kpis(t.votes, t.sessions, t.classes, t.session_logs),
        "school_id", "gut_count", "mittel_count", "schlecht_count", "total_votes", "pct_gut", "pct_schlecht", "session_count",
    )
    assert got == [
        ("a", 5, 6, 5, 16, 31.2, 31.2, 7),
        ("b", 0, 0, 1, 1, 0.0, 100.0, 1),
        ("c", 0, 0, 0, 0, 0.0, 0.0, 1),
    ]


def test_legacy_summary(t):
    got = rows(R.legacy_summary(t.session_logs), "school_id", "gut_count", "mittel_count", "schlecht_count",
               "total_votes", "session_count", "pct_gut")
    assert got == [("a", 1, 4, 3, 8, 2, 12.5), ("c", 0, 0, 0, 0, 1, None)]


def test_daily_vote_counts(t):
    got = rows(R.daily_vote_counts(t.votes, t.sessions, t.classes).where("school_id = 'a'"), "date", "vote", "vote_count")
    d = date(2024, 3, 4)
    assert got == sorted([
        (d, "Gut", 3), (d, "Mittel", 1), (d, "Schlecht", 1), (d, "gut", 1),
        (date(2024, 3, 5), "Mittel", 1), (date(2024, 3, 6), "Schlecht", 1), (date(2024, 3, 7), "Gut", 1),
    ])


def test_daily_vote_counts_in_range(t):
    got = rows(
        R.daily_vote_counts(t.votes, t.sessions, t.classes, date(2024, 3, 5), date(2024, 3, 6)).where("school_id = 'a'"),
        "date", "vote_count",
    )
    assert got == [(date(2024, 3, 5), 1), (date(2024, 3, 6), 1)]


def test_phase_vote_counts(t):
    got = rows(R.phase_vote_counts(t.votes, t.sessions, t.classes).where("school_id = 'a'"), "phase", "vote", "vote_count")
    assert got == sorted([(ARR, "Gut", 3), (ARR, "Mittel", 2), (ARR, "Schlecht", 1),
                          (DEP, "Gut", 1), (DEP, "Schlecht", 1), (DEP, "gut", 1)])


def test_class_vote_counts_merge_names(t):
    got = rows(R.class_vote_counts(t.votes, t.sessions, t.classes).where("school_id = 'a'"), "class_name", "vote", "vote_count")
    assert got == sorted([("5a", "Gut", 4), ("5a", "Mittel", 1), ("5a", "Schlecht", 1), ("5a", "gut", 1),
                          ("10b", "Mittel", 1), ("10b", "Schlecht", 1)])


def test_class_vote_counts_empty_selection(t):
    assert R.class_vote_counts(t.votes, t.sessions, t.classes, class_names=[]).count() == 0
    only = R.class_vote_counts(t.votes, t.sessions, t.classes, class_names=["10b"], phases=[DEP])
    assert rows(only, "class_name", "vote", "vote_count") == [("10b", "Schlecht", 1)]


def test_class_totals_latest_vote_order(t):
    df = R.class_totals(t.votes, t.sessions, t.classes).where("school_id = 'a'").orderBy("last_voted_at", ascending=False)
    got = [(r.class_name, r.gut_count, r.mittel_count, r.schlecht_count, r.total_votes) for r in df.collect()]
    assert got == [("5a", 4, 1, 1, 6), ("10b", 0, 1, 1, 2)]


def test_vote_date_bounds(t):
    got = rows(R.vote_date_bounds(t.votes, t.sessions, t.classes), "school_id", "first_date", "last_date")
    assert got[0] == ("a", date(2024, 3, 4), date(2024, 3, 7))


def test_filter_options(t):
    got = rows(R.filter_options(t.votes, t.sessions, t.classes).where("school_id = 'a'"), "dimension", "value")
    assert got == [("class_name", "10b"), ("class_name", "5a"), ("phase", ARR), ("phase", DEP)]


def test_vote_date_filter(t):
    df = R.vote_date_filter(t.votes, t.sessions, t.classes, date(2024, 3, 5), date(2024, 3, 6))
    assert rows(df, "school_id", "vote_id") == [("a", 7), ("a", 8)]


def test_session_history_default_selection(t):
    df = R.session_history(t.votes, t.sessions, t.classes).where("school_id = 'a'").orderBy("started_at", ascending=False)
    assert [r.session_id for r in df.collect()] == [9, 2, 1]


def test_vote_shares_and_rounding(t):
    got = rows(R.vote_shares(t.votes, t.sessions, t.classes, t.session_logs), "school_id", "vote", "vote_count", "share")
    assert ("a", "Gut", 5, 31.2) in got and ("a", "Mittel", 6, 37.5) in got
    assert not [r for r in got if r[0] == "c"]


def test_label_shares_on_any_counts_frame(spark):
    counts = spark.createDataFrame([("x", 5, 6, 5), ("y", 0, 0, 0), ("z", 0, 2, 0)],
                                   "k string, gut_count bigint, mittel_count bigint, schlecht_count bigint")
    got = rows(R.label_shares(counts, ["k"]), "k", "vote", "vote_count", "share")
    assert got == sorted([("x", "Gut", 5, 31.2), ("x", "Mittel", 6, 37.5), ("x", "Schlecht", 5, 31.2),
                          ("z", "Gut", 0, 0.0), ("z", "Mittel", 2, 100.0), ("z", "Schlecht", 0, 0.0)])


def test_filters_on_facts(t):
    facts = FA.vote_facts(t.votes, t.sessions, t.classes)
    assert R.filter_dates(facts, date(2024, 3, 5), None).count() == facts.count()
    assert rows(R.filter_dates(facts, date(2024, 3, 5), date(2024, 3, 6)), "vote_id") == [(7,), (8,)]
    assert R.filter_selection(facts, [], None).count() == 0
    assert rows(R.filter_selection(facts, ["10b"], [ARR]), "vote_id") == [(7,)]


def test_display_orders(t):
    from tallyspark.operators.ordering import display_order

    history = display_order(R.session_history(t.votes, t.sessions, t.classes), "session_history")
    assert [r.session_id for r in history.where("school_id = 'a'").collect()] == [9, 2, 1]
    totals = display_order(R.class_totals(t.votes, t.sessions, t.classes), "class_totals")
    assert [r.class_name for r in totals.where("school_id = 'a'").collect()] == ["5a", "10b"]
    listed = display_order(S.class_list(t.classes), "class_list").where("school_id = 'a'")
    assert [r.class_name for r in listed.collect()] == ["10b", "5a", "5a", "Ö-Kurs"]
    active = display_order(S.active_sessions(t.sessions, t.classes, t.votes), "active_sessions")
    assert [r.session_id for r in active.where("school_id = 'a'").collect()] == [8, 4, 3]


def test_a_school_with_odd_labels_only_raises_no_alert_and_no_error(spark):
    """Made-up votes: school x has only labels that count nowhere, school y one bad day among good ones."""
    from tallyspark.operators import reports as R
    from tallyspark.sources import schemas

    day = lambda d: ts(f"2024-03-{d:02d} 08:00:00")
    classes = spark.createDataFrame([("x", 1, "1a", None), ("y", 1, "1a", None)], schemas.CLASSES)
    sessions = spark.createDataFrame([(s, 1, 1, ARR, day(4), day(4), False) for s in "xy"], schemas.SESSIONS)
    rows = [("x", i, 1, "gut", day(4)) for i in range(30)]
    rows += [("y", i, 1, "Gut" if i < 80 else "Schlecht", day(4 if i < 80 else 5)) for i in range(100)]
    votes = spark.createDataFrame(rows, schemas.VOTES)
    got = R.mood_alert_days(votes, sessions, classes).collect()
    assert [(r.school_id, str(r.date), r.day_votes, r.day_pct, r.school_pct) for r in got] == [("y", "2024-03-05", 20, 100.0, 20.0)]
