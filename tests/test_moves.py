"""Moving rows between tables: nothing is lost, references hold, and report figures stay the same."""

from __future__ import annotations

import unicodedata
from collections import Counter
from datetime import date, datetime

import pytest

from golden import golden_tables
from tallyspark.operators import reports as R
from tallyspark.operators import sessions as S
from tallyspark.operators import timelines as TL
from tallyspark.plans import moves
from tallyspark.sources import schemas
from tallyspark.sources.tables import PollTables, load_tables


@pytest.fixture(scope="module", params=["sf0.001", "golden"])
def t(spark, data_root, request):
    """Stored tables, and the hand-made ones, in which two schools share ids."""
    return golden_tables(spark) if request.param == "golden" else load_tables(spark, f"{data_root}/{request.param}")


def rows(df, *columns) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def written(spark, folder, **kept) -> PollTables:
    read = lambda name: spark.read.schema(schemas.TABLES[name]).parquet(f"{folder}/{name}")
    return PollTables(**{n: kept.get(n) if n in kept else read(n) for n in ("classes", "sessions", "votes", "session_logs")})


def kpis(t: PollTables) -> Counter:
    return rows(R.overall_kpis(t.votes, t.sessions, t.classes, t.session_logs))


def test_shared_tables_keep_rows_and_references(spark, t, scratch):
    moved = moves.migrate_to_shared_tables(spark, t, f"{scratch}/shared").collect()
    new = written(spark, f"{scratch}/shared")
    session_of = {(r.school_id, r.session_id): r.class_id for r in t.sessions.collect()}
    classes = {(r.school_id, r.class_id) for r in t.classes.collect()}

    assert Counter((r.school_id, r.old_vote_id, r.old_session_id, r.vote, r.voted_at) for r in moved) == rows(
        t.votes, "school_id", "vote_id", "session_id", "vote", "voted_at"
    )
    assert len({r.vote_id for r in moved}) == len(moved)
    for r in moved:
        known = (r.school_id, r.old_session_id) in session_of
        assert (r.session_id is not None) == known
        assert (r.class_id is not None) == (known and (r.school_id, session_of[r.school_id, r.old_session_id]) in classes)
    pairs = {(r.school_id, r.old_session_id, r.session_id) for r in moved if r.session_id}
    assert len(pairs) == len({p[:2] for p in pairs}) == len({p[2] for p in pairs})

    ids = [r.session_id for r in new.sessions.collect()]
    assert len(set(ids)) == len(ids) == t.sessions.count()
    assert new.classes.select("class_id").distinct().count() == t.classes.count()
    assert new.sessions.where("class_id is not null").join(new.classes, ["school_id", "class_id"], "left_anti").count() == 0
    assert rows(new.session_logs) == rows(t.session_logs)
    assert kpis(new) == kpis(t)


def test_archive_keeps_figures_and_runs_once(spark, t, scratch):
    before = date(2024, 3, 5) if t.sessions.count() < 20 else moves.FIRST_ARCHIVE_CUT
    archived = moves.archive_school_year(spark, t, f"{scratch}/a", before)
    assert 0 < archived.count() < t.sessions.count()
    new = written(spark, f"{scratch}/a", classes=t.classes)
    assert min(r.log_id for r in archived.collect()) > max(r.log_id for r in t.session_logs.collect())
    new = PollTables(t.classes, new.sessions, new.votes, t.session_logs.unionByName(new.session_logs))
    assert new.session_logs.select("log_id").distinct().count() == new.session_logs.count()
    assert kpis(new) == kpis(t)
    assert new.votes.join(archived, ["school_id", "session_id"], "left_semi").count() == 0
    assert moves.archive_school_year(spark, new, f"{scratch}/b", before).count() == 0


def test_merged_classes(spark, t, scratch):
    norm = lambda name: unicodedata.normalize("NFC", (name or "").strip()).casefold()
    kept: dict = {}
    for r in sorted(t.classes.collect(), key=lambda r: r.class_id):
        kept.setdefault((r.school_id, norm(r.class_name) or r.class_id), r.class_id)
    target = {(r.school_id, r.class_id): kept[r.school_id, norm(r.class_name) or r.class_id] for r in t.classes.collect()}
    found = moves.merge_duplicate_classes(spark, t.classes, t.sessions, f"{scratch}/m")
    others = [c for c in schemas.SESSIONS.names if c != "class_id"]
    assert rows(found, "class_id", *others) == Counter(
        (target.get((r.school_id, r.class_id), r.class_id), *(r[c] for c in others)) for r in t.sessions.collect()
    )
    classes = spark.read.parquet(f"{scratch}/m/classes")
    assert {(r.school_id, r.class_id) for r in classes.collect()} == {(s, c) for (s, _), c in kept.items()}
    replaced = {(r.school_id, r.class_id): r.kept_class_id for r in spark.read.parquet(f"{scratch}/m/replaced").collect()}
    assert replaced and replaced == {k: c for k, c in target.items() if c != k[1]}
    again = moves.merge_duplicate_classes(spark, classes, found, f"{scratch}/n")
    assert rows(again) == rows(found) and spark.read.parquet(f"{scratch}/n/replaced").count() == 0


def test_silence_report_lists_schools_without_sessions(spark, t):
    found = S.class_silence_report(t.classes, t.sessions.limit(0), min_days=0)
    assert rows(found, "school_id", "class_id", "silent_days") == Counter((r.school_id, r.class_id, 0) for r in t.classes.collect())


def test_board_at_given_times(spark):
    t = golden_tables(spark)
    times = [datetime(2024, 3, 4, 7, 52), datetime(2024, 3, 4, 8, 10), datetime(2024, 3, 6, 0, 1), datetime(2024, 3, 4, 7, 52)]
    found = TL.board_as_of(t.sessions, t.classes, t.votes, times)
    assert rows(found, "as_of", "school_id", "session_id", "total_votes") == Counter({
        (times[0], "a", 1, 3): 1, (times[0], "b", 1, 1): 1,  # a session is no longer open when it ends
        (times[2], "a", 3, 1): 1, (times[2], "a", 4, 1): 1,
    })
    assert TL.board_as_of(t.sessions, t.classes, t.votes, []).count() == 0
