"""Every ready-to-run job runs on the tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tallyspark import jobs
from tallyspark.__main__ import job_names as cli_job_names


def job_names() -> list[str]:
    return cli_job_names()


def test_every_job_is_found():
    assert len(job_names()) >= 70


@pytest.mark.parametrize("name", job_names())
def test_job_runs_on_odd_rows(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/odd")
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))


# Jobs reading a file stream need the source folder to exist, so they are left out.
READ_ONLY = [
    n for n in job_names()
    if not n.startswith(("stream_", "ingest_", "live_", "expire_")) and n != "incremental_daily_refresh"
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_job_on_missing_tables_gives_typed_empty_result(spark, scratch, name):
    df = getattr(jobs, name)(spark, f"{scratch}/no-tables")
    if name == "conform_tables":
        assert sorted((r.kept_rows, r.quarantined_rows) for r in df.collect()) == [(0, 0)] * 4
    else:
        assert df.count() == 0
