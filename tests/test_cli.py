"""The command line runs a job and writes its result."""

from __future__ import annotations

import pytest

from tallyspark.__main__ import job_names, main, run


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "overall_kpis" in listed and "live_board_stream" in listed and len(listed) == len(job_names())


def test_runs_a_job(spark, tiny_dir, scratch):
    run(spark, "overall_kpis", tiny_dir, f"{scratch}/kpis")
    assert spark.read.parquet(f"{scratch}/kpis").count() > 0


def test_unknown_job(spark, tiny_dir, scratch):
    with pytest.raises(SystemExit):
        run(spark, "no_such_job", tiny_dir, f"{scratch}/x")
