"""Every job returns the same columns, in the same order and with the same types."""

from __future__ import annotations

import pytest

from tallyspark import jobs

COLUMNS = {
    "active_session_count": "school_id string, open_sessions bigint",
    "active_sessions": "school_id string, session_id bigint, phase string, started_at timestamp_ntz, class_name string, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint",
    "archive_school_year": "school_id string, session_id bigint, log_id bigint, logged_at timestamp_ntz, phase string, gut_count bigint, mittel_count bigint, schlecht_count bigint",
    "board_as_of": "as_of timestamp_ntz, school_id string, session_id bigint, phase string, started_at timestamp_ntz, class_name string, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint",
    "dashboard_cube": "school_id string, by_date boolean, by_phase boolean, by_class boolean, date date, phase string, class_name string, gut_count bigint, mittel_count bigint, schlecht_count bigint, other_count bigint, total_votes bigint",
    "expire_open_sessions": "school_id string, session_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, state string",
    "live_mood_alerts": "school_id string, session_id bigint, class_id bigint, class_name string, alert_at timestamp_ntz, votes_then bigint, schlecht_then bigint",
    "merge_duplicate_classes": "school_id string, session_id bigint, class_id bigint, phase string, started_at timestamp_ntz, ended_at timestamp_ntz, is_discarded boolean",
    "migrate_to_shared_tables": "school_id string, old_vote_id bigint, old_session_id bigint, vote_id bigint, session_id bigint, class_id bigint, vote string, voted_at timestamp_ntz",
    "mood_shift_days": "school_id string, class_name string, shift_date date, days_before bigint, days_after bigint, pct_before double, pct_after double, score double, is_shift boolean",
    "peak_open_sessions": "school_id string, date date, peak_open bigint, peak_at timestamp_ntz, peak_ended bigint",
    "append_votes": "school_id string, vote_id bigint, session_id bigint, vote string, voted_at timestamp_ntz",
    "apply_class_requests": "school_id string, class_id bigint, class_name string, created_at timestamp_ntz",
    "apply_session_requests": "school_id string, session_id bigint, class_id bigint, phase string, started_at timestamp_ntz, ended_at timestamp_ntz, is_discarded boolean",
    "approx_session_size_quantiles": "school_id string, phase string, sessions bigint, p50 bigint, p90 bigint",
    "approx_voting_classes_per_month": "school_id string, month date, classes_estimate bigint",
    "class_list": "school_id string, class_id bigint, class_name string, created_at timestamp_ntz, position int",
    "class_monthly_trend": "school_id string, class_name string, month date, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint, pct_gut double, pct_schlecht double",
    "class_name_conflicts": "school_id string, norm_name string, class_count bigint, class_ids array<bigint>, variants bigint",
    "class_participation": "school_id string, class_name string, closed_sessions bigint, vote_rows bigint, avg_votes double",
    "class_participation_trend": "school_id string, class_name string, school_year date, closed_sessions bigint, vote_rows bigint, avg_votes double",
    "class_phase_selection": "school_id string, vote_id bigint, class_name string, phase string, vote string",
    "class_report": "school_id string, class_name string, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint, pct_gut double, pct_schlecht double, closed_sessions bigint, last_voted_at timestamp_ntz",
    "class_silence_report": "school_id string, class_id bigint, class_name string, last_session_date date, silent_days bigint",
    "class_status": "school_id string, class_id bigint, class_name string, is_active boolean, phase string, total_votes bigint",
    "class_totals": "school_id string, class_name string, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint, last_voted_at timestamp_ntz",
    "class_vote_counts": "school_id string, class_name string, vote string, vote_count bigint",
    "classes_with_several_open": "school_id string, class_id bigint, open_count bigint, oldest_start timestamp_ntz, newest_start timestamp_ntz, oldest_session_id bigint",
    "close_sessions": "school_id string, session_id bigint, class_id bigint, phase string, started_at timestamp_ntz, ended_at timestamp_ntz, is_discarded boolean",
    "closed_sessions": "school_id string, session_id bigint, phase string, started_at timestamp_ntz, ended_at timestamp_ntz, date date, class_name string, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint",
    "conform_tables": "table_name string, kept_rows bigint, quarantined_rows bigint",
    "create_classes": "school_id string, class_id bigint, class_name string, created_at timestamp_ntz",
    "daily_share_trend": "school_id string, date date, gut_count bigint, mittel_count bigint, schlecht_count bigint, other_count bigint, total_votes bigint, pct_gut double, pct_schlecht double",
    "daily_vote_counts": "school_id string, date date, vote string, vote_count bigint",
    "dashboard_refresh": "school_id string, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint, pct_gut double, pct_schlecht double, session_count bigint",
    "data_quality_report": "school_id string, total_rows bigint, odd_label bigint, no_session bigint, deleted_class bigint, discarded bigint, unknown_state bigint, after_end bigint, no_time bigint",
    "delete_classes": "school_id string, class_id bigint, class_name string, created_at timestamp_ntz",
    "discard_sessions": "school_id string, session_id bigint, class_id bigint, phase string, started_at timestamp_ntz, ended_at timestamp_ntz, is_discarded boolean, remaining_votes bigint",
    "filter_options": "school_id string, dimension string, value string",
    "import_legacy_sheet": "school_id string, log_id bigint, logged_at timestamp_ntz, phase string, gut_count bigint, mittel_count bigint, schlecht_count bigint",
    "incremental_daily_refresh": "school_id string, date date, vote string, vote_count bigint",
    "ingest_votes_stream": "school_id string, vote_id bigint, session_id bigint, vote string, voted_at timestamp_ntz",
    "late_vote_report": "school_id string, date date, late_votes bigint, late_sessions bigint, max_minutes_late bigint",
    "legacy_log_scan": "school_id string, log_id bigint, logged_at timestamp_ntz, phase string, gut_count bigint, mittel_count bigint, schlecht_count bigint, date date, class_name string",
    "legacy_repeat_groups": "school_id string, logged_at timestamp_ntz, phase string, gut_count bigint, mittel_count bigint, schlecht_count bigint, copies bigint, first_log_id bigint, last_log_id bigint",
    "legacy_rows": "school_id string, log_id bigint, logged_at timestamp_ntz, phase string, gut_count bigint, mittel_count bigint, schlecht_count bigint",
    "legacy_summary": "school_id string, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint, session_count bigint, pct_gut double",
    "legacy_vs_new": "school_id string, legacy_total bigint, new_total bigint, legacy_pct_gut double, legacy_pct_schlecht double, new_pct_gut double, new_pct_schlecht double",
    "live_board_stream": "school_id string, session_id bigint, class_id bigint, phase string, started_at timestamp_ntz, since string, class_name string, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint",
    "merge_live_events": "school_id string, session_id bigint, class_id bigint, phase string, started_at timestamp_ntz, ended_at timestamp_ntz, is_discarded boolean",
    "monthly_trend_with_legacy": "school_id string, month date, gut_count bigint, mittel_count bigint, schlecht_count bigint, legacy_rows bigint, total_votes bigint, pct_gut double",
    "mood_alert_days": "school_id string, date date, day_votes bigint, day_pct double, school_pct double",
    "open_sessions": "school_id string, session_id bigint, class_id bigint, phase string, started_at timestamp_ntz, ended_at timestamp_ntz, is_discarded boolean",
    "orphan_sessions": "school_id string, session_id bigint, class_id bigint, state string, vote_rows bigint",
    "overall_kpis": "school_id string, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint, pct_gut double, pct_schlecht double, session_count bigint",
    "phase_gap_by_class": "school_id string, class_name string, arrival_votes bigint, home_votes bigint, arrival_pct_schlecht double, home_pct_schlecht double, gap double",
    "phase_report": "school_id string, phase string, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint, pct_gut double, pct_schlecht double",
    "phase_vote_counts": "school_id string, phase string, vote string, vote_count bigint",
    "publish_school_extracts": "school_id string, fact_rows bigint",
    "publish_open_data": "school_id string, date date, class_name string, classes bigint, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint",
    "range_sketches": "school_id string, start_date date, end_date date, votes bigint, rounds bigint, classes_estimate bigint, p50 bigint, p90 bigint",
    "replay_request_log": "school_id string, session_id bigint, class_id bigint, phase string, started_at timestamp_ntz, ended_at timestamp_ntz, is_discarded boolean",
    "rolling_week_share": "school_id string, date date, window_votes bigint, pct_gut double, pct_schlecht double",
    "school_filter": "school_id string, vote_id bigint, session_id bigint, vote string, voted_at timestamp_ntz",
    "school_ranking": "school_id string, total_votes bigint, pct_gut double, rank int",
    "session_duration_profile": "school_id string, phase string, sessions bigint, median_minutes double, p90_minutes double, max_minutes bigint",
    "session_first_vote_delay": "school_id string, phase string, sessions bigint, before_start bigint, median_seconds double, p90_seconds double",
    "session_history": "school_id string, session_id bigint, class_name string, phase string, started_at timestamp_ntz, ended_at timestamp_ntz, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint",
    "session_info": "school_id string, session_id bigint, phase string, started_at timestamp_ntz, class_name string",
    "session_quality_report": "school_id string, total_rows bigint, no_class bigint, odd_phase bigint, no_start bigint, end_before_start bigint, unknown_state bigint, open_count bigint",
    "session_vote_counts": "school_id string, session_id bigint, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint",
    "stale_open_sessions": "school_id string, session_id bigint, class_id bigint, class_name string, started_at timestamp_ntz, age_hours bigint",
    "stream_daily_counts": "school_id string, date date, vote string, vote_count bigint",
    "stream_open_session_count": "school_id string, open_sessions bigint",
    "stream_school_kpis": "school_id string, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint",
    "stream_session_tallies": "school_id string, session_id bigint, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint",
    "stream_vote_facts": "school_id string, vote_id bigint, vote string, voted_at timestamp_ntz, phase string, session_start timestamp_ntz, class_name string, class_id bigint, session_id bigint, date date, hour int",
    "tap_bursts": "school_id string, session_id bigint, vote string, burst_start timestamp_ntz, burst_end timestamp_ntz, taps bigint, session_votes bigint",
    "top_bad_classes": "school_id string, rank int, class_name string, total_votes bigint, pct_schlecht double",
    "validate_legacy_sheet": "school_id string, phase string, gut_count bigint, mittel_count bigint, schlecht_count bigint, timestamp string, bad_time boolean, bad_phase boolean, null_count boolean, negative_count boolean",
    "vote_date_bounds": "school_id string, first_date date, last_date date",
    "vote_date_filter": "school_id string, vote_id bigint, vote string, voted_at timestamp_ntz, date date",
    "vote_facts": "school_id string, vote_id bigint, vote string, voted_at timestamp_ntz, phase string, session_start timestamp_ntz, class_name string, class_id bigint, session_id bigint, date date, hour int",
    "vote_hour_profile": "school_id string, hour int, gut_count bigint, mittel_count bigint, schlecht_count bigint, all_votes bigint",
    "vote_shares": "school_id string, vote string, vote_count bigint, share double",
    "weekday_profile": "school_id string, phase string, weekday int, gut_count bigint, mittel_count bigint, schlecht_count bigint, total_votes bigint, pct_schlecht double",
}


def test_every_job_is_listed():
    from tallyspark.__main__ import job_names

    assert sorted(COLUMNS) == job_names()


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_output_columns(spark, tiny_dir, name):
    df = getattr(jobs, name)(spark, tiny_dir)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == COLUMNS[name]
