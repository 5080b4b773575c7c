"""Every job with reference SQL returns exactly the rows the SQL states (order ignored)."""

from __future__ import annotations

import pytest

from compare import diff
from tallyspark import jobs
from tallyspark.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, small_dir, name):
    job = getattr(jobs, name)
    assert diff(job(spark, small_dir), small_dir, SQL[name]) is None


# Tables with NULLs, repeated rows and repeated keys.
ODD_CASES = [
    "overall_kpis",
    "closed_sessions",
    "active_sessions",
    "class_status",
    "daily_vote_counts",
    "data_quality_report",
    "legacy_summary",
    "monthly_trend_with_legacy",
    "session_quality_report",
    "apply_session_requests",
    "create_classes",
    "validate_legacy_sheet",
]
