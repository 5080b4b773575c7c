"""Laws that hold on any poll data."""

from __future__ import annotations

from tallyspark.operators import facts as FA
from tallyspark.operators import reports as R
from tallyspark.operators import sessions as S
from tallyspark.sources.tables import PollTables, load_tables
from tallyspark.sources.tenants import for_schools


def test_schools_never_affect_each_other(spark, small_dir):
    t = load_tables(spark, small_dir)
    school = t.votes.select("school_id").orderBy("school_id").first().school_id
    only = PollTables(*(for_schools(df, [school]) for df in (t.classes, t.sessions, t.votes, t.session_logs)))
    whole = R.overall_kpis(t.votes, t.sessions, t.classes, t.session_logs).where(f"school_id = '{school}'")
    alone = R.overall_kpis(only.votes, only.sessions, only.classes, only.session_logs)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, alone.collect()))


def test_label_counts_sum_to_facts(spark, small_dir):
    t = load_tables(spark, small_dir)
    facts = FA.vote_facts(t.votes, t.sessions, t.classes)
    timed = facts.where("voted_at IS NOT NULL").count()
    total = facts.count()
    daily = R.daily_vote_counts(t.votes, t.sessions, t.classes).groupBy().sum("vote_count").first()[0]
    phase = R.phase_vote_counts(t.votes, t.sessions, t.classes).groupBy().sum("vote_count").first()[0]
    klass = R.class_vote_counts(t.votes, t.sessions, t.classes).groupBy().sum("vote_count").first()[0]
    assert daily == timed and phase == total and klass == total


def test_open_closed_discarded_partition_sessions(spark, small_dir):
    t = load_tables(spark, small_dir)
    open_ = S.active_sessions(t.sessions, t.classes, t.votes).count()
    closed = S.closed_sessions(t.sessions, t.classes, t.votes).count()
    discarded = t.sessions.where("is_discarded").count()
    unknown = t.sessions.where("is_discarded IS NULL").count()
    assert open_ + closed + discarded + unknown == t.sessions.count()
