"""Plan shape: filters reach the scan, no cartesian products, Python only where needed."""

from __future__ import annotations

import pytest

from tallyspark import jobs
from tallyspark.operators import facts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Read-only jobs: building their plan runs nothing but a count of the votes.
REPORTS = [
    "overall_kpis", "vote_facts", "closed_sessions", "active_sessions", "active_session_count",
    "session_vote_counts", "session_info", "class_status", "class_list", "orphan_sessions",
    "stale_open_sessions", "classes_with_several_open", "legacy_summary", "legacy_rows", "legacy_log_scan",
    "school_filter", "daily_vote_counts", "phase_vote_counts", "class_vote_counts", "class_totals",
    "vote_date_bounds", "filter_options", "class_phase_selection", "session_history", "class_report",
    "daily_share_trend", "phase_report", "vote_hour_profile", "weekday_profile", "top_bad_classes",
    "rolling_week_share", "mood_alert_days", "approx_voting_classes_per_month", "vote_shares",
    "school_ranking", "legacy_vs_new", "monthly_trend_with_legacy", "vote_date_filter",
    "class_participation", "approx_session_size_quantiles", "data_quality_report",
    "session_quality_report", "legacy_repeat_groups", "session_duration_profile", "late_vote_report",
    "class_monthly_trend", "phase_gap_by_class", "class_participation_trend", "session_first_vote_delay",
    "dashboard_cube", "mood_shift_days", "peak_open_sessions", "board_as_of",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


@pytest.mark.parametrize("name", ["overall_kpis", "daily_vote_counts", "class_report", "data_quality_report"])
def test_final_plan_is_code_generated(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final and "*(" in final


def test_date_range_reaches_parquet_scan(spark, small_dir):
    text = jobs.vote_date_filter(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(voted_at), GreaterThanOrEqual(voted_at" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(jobs.active_session_count(spark, small_dir))
    assert "ReadSchema: struct<school_id:string,ended_at:timestamp_ntz,is_discarded:boolean>" in text


def test_votes_are_aggregated_before_the_session_join(spark, small_dir):
    """The shuffle of votes carries partial per-session counts, not vote rows."""
    df = jobs.overall_kpis(spark, small_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join Inner")
    assert join_at > 0 and "Aggregate [school_id#" in text[join_at:]


def test_tap_bursts_shuffle_votes_once(spark, small_dir):
    assert plan(jobs.tap_bursts(spark, small_dir)).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["tap_bursts", "board_as_of", "late_vote_report", "vote_facts", "data_quality_report"])
def test_single_votes_are_sorted_in_more_parts_the_more_there_are(spark, small_dir, monkeypatch, name):
    whole = getattr(jobs, name)(spark, small_dir)
    monkeypatch.setattr(facts, "VOTES_PER_TASK", 5000)
    parts = -(-spark.read.parquet(f"{small_dir}/votes.parquet").count() // 5000)
    split = getattr(jobs, name)(spark, small_dir)
    assert parts > 8
    assert f", {parts}), REPARTITION_BY_NUM" in plan(split)
    assert sorted(map(repr, split.collect())) == sorted(map(repr, whole.collect()))
