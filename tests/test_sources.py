"""Reading tables, tenant filters, legacy sheets and conforming."""

from __future__ import annotations

import pytest

from golden import ts
from tallyspark.functions.labels import UNICODE_WHITESPACE
from tallyspark.plans import extracts
from tallyspark.sources import legacy, schemas
from tallyspark.sources.tables import PollTables, read_table
from tallyspark.sources.tenants import for_schools


def test_missing_table_reads_as_empty(spark, scratch):
    df = read_table(spark, scratch, "votes")
    assert df.count() == 0 and df.schema == schemas.VOTES


def test_declared_schema_keeps_leading_zeros(spark, scratch):
    spark.createDataFrame([("0017", 1, 1, "Gut", None)], schemas.VOTES).write.parquet(f"{scratch}/votes.parquet")
    assert read_table(spark, scratch, "votes").first().school_id == "0017"


def test_python_and_spark_agree_on_white_space():
    assert len(UNICODE_WHITESPACE) == 29 and "​" not in UNICODE_WHITESPACE
    assert "　" in UNICODE_WHITESPACE and "\xa0" in UNICODE_WHITESPACE


def test_school_filter_loose_ids(spark):
    votes = spark.createDataFrame(
        [("0017", 1, 1, "Gut", None), ("gs-a", 2, 1, "Gut", None), ("GS-A", 3, 1, "Gut", None)], schemas.VOTES)
    assert sorted(r.vote_id for r in for_schools(votes, ["  GS-A\t", "0017"]).collect()) == [1, 2]
    assert for_schools(votes, []).count() == 3 and for_schools(votes, None).count() == 3


SHEET_TIMES = [
    ("2022-03-14\n", None),
    ("2022-03-14 07:55:00", ts("2022-03-14 07:55:00")),
    ("2022-03-14T07:55:00", ts("2022-03-14 07:55:00")),
    ("2022-03-14", ts("2022-03-14 00:00:00")),
    ("2022-03-14 07:55:00.250000", ts("2022-03-14 07:55:00.250000")),
    ("14.03.2022 07:55", None),
    ("2022-02-30", None),
    ("2022-03-14 24:00:00", None),
    (" 2022-03-14", None),
    ("", None),
    ("unbekannt", None),
    (None, None),
]


def test_sheet_times(spark):
    df = spark.createDataFrame([(t,) for t, _ in SHEET_TIMES], "timestamp string")
    got = [r.t for r in df.select(legacy.parse_sheet_time("timestamp").alias("t")).collect()]
    assert got == [want for _, want in SHEET_TIMES]


def sheet(spark, rows):
    return spark.createDataFrame(rows, schemas.LEGACY_IMPORT)


def test_import_job_fails_on_a_missing_column(spark, scratch):
    from tallyspark import jobs

    sheet(spark, [("a", "Nach Hause gehen", 1, 2, 3, "2022-03-14", None, None)]).drop("timestamp").write.parquet(f"{scratch}/legacy_import.parquet")
    with pytest.raises(ValueError, match="timestamp"):
        jobs.import_legacy_sheet(spark, scratch)


def test_school_extracts_round_trip(spark, scratch):
    from golden import golden_tables

    t = golden_tables(spark)
    t = PollTables(t.classes.replace("a", "0017", "school_id"), t.sessions.replace("a", "0017", "school_id"),
                   t.votes.replace("a", "0017", "school_id"), t.session_logs)
    out = f"{scratch}/extracts"
    counts = {r.school_id: r.fact_rows for r in extracts.publish_school_extracts(spark, t, out).collect()}
    assert counts == {"0017": 9, "b": 1}
    one = extracts.read_school_extract(spark, out, "0017")
    assert one.count() == 9 and one.first().school_id == "0017"
    # The next run's extracts hold no school that has lost its facts.
    fewer = PollTables(t.classes, t.sessions, t.votes.where("vote_id <> 1 AND school_id <> 'b'"), t.session_logs)
    counts = {r.school_id: r.fact_rows for r in extracts.publish_school_extracts(spark, fewer, f"{scratch}/next").collect()}
    assert counts == {"0017": 8}


def test_dashboard_refresh_tables_equal_their_reports(spark, small_dir, scratch):
    from tallyspark.operators import reports as R
    from tallyspark.operators import sessions as S
    from tallyspark.plans import dashboard
    from tallyspark.sources.tables import load_tables

    t = load_tables(spark, small_dir)
    out = f"{scratch}/dash"
    kpis = dashboard.dashboard_refresh(spark, t, out)

    def same(written, report):
        assert sorted(map(tuple, written.collect())) == sorted(map(tuple, report.select(*written.columns).collect()))

    same(kpis, R.overall_kpis(t.votes, t.sessions, t.classes, t.session_logs))
    same(spark.read.parquet(f"{out}/session_history"), S.closed_sessions(t.sessions, t.classes, t.votes))
    same(spark.read.parquet(f"{out}/daily_counts"), R.daily_vote_counts(t.votes, t.sessions, t.classes))
    same(spark.read.parquet(f"{out}/class_counts"), R.class_vote_counts(t.votes, t.sessions, t.classes))
    same(spark.read.parquet(f"{out}/legacy_summary"), R.legacy_summary(t.session_logs))


def test_csv_sheet_round_trip(spark, scratch):
    # A sheet made up for the test, exported as CSV with an unreadable count and time.
    rows = [("a", "Nach Hause gehen", "3", "1", "x", "2022-03-14 07:55:00", "7b", "ok"),
            ("b", "Ankunft in der Schule", "2", "2", "2", "14.03.2022", None, None)]
    spark.createDataFrame(rows, "school_id string, phase string, gut_count string, mittel_count string, "
                          "schlecht_count string, timestamp string, klasse string, bemerkung string") \
        .coalesce(1).write.option("header", True).csv(f"{scratch}/sheet")
    raw = legacy.read_legacy_sheet(spark, f"{scratch}/sheet")
    new = {r.school_id: r for r in legacy.sheet_to_logs(raw, spark.createDataFrame([], schemas.SESSION_LOGS)).collect()}
    assert new["a"].gut_count == 3 and new["a"].schlecht_count is None and new["a"].logged_at == ts("2022-03-14 07:55:00")
    assert new["b"].logged_at is None
    flags = {r.school_id: (r.bad_time, r.null_count) for r in legacy.validate_legacy_sheet(raw).where("_bad").collect()}
    assert flags == {"a": (False, True), "b": (True, False)}
