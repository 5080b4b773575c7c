"""Run one job from the command line and write its result as Parquet.

    python -m tallyspark JOB DATA_DIR OUTPUT      (or spark-submit with this file)
    python -m tallyspark --list

DATA_DIR holds one Parquet table per name (``votes.parquet``, ...). OUTPUT
must not exist yet. Jobs that write further tables put them under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tallyspark import jobs


def job_names() -> list[str]:
    """Every ready-to-run job: public functions of ``tallyspark.jobs`` taking (spark, data_dir)."""
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if not name.startswith("_")
        and inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    )


def run(spark: SparkSession, job: str, data_dir: str, output: str) -> None:
    """Run ``job`` on ``data_dir`` and write its result to ``output``."""
    if job not in job_names():
        raise SystemExit(f"unknown job {job!r}; see --list")
    getattr(jobs, job)(spark, data_dir).write.mode("errorifexists").parquet(output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyspark", description=__doc__.split("\n")[0])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    spark = SparkSession.builder.appName(f"tallyspark-{args.job}").getOrCreate()
    run(spark, args.job, args.data_dir, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
