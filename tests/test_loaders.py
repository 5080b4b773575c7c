"""The database loaders' DataFrame steps: column mapping and tenants.

No database is opened here; the decoding of files and the JDBC reads are
left to deployments that have them.
"""

from __future__ import annotations

from golden import ts
from tallyspark.sources import schemas
from tallyspark.sources.school_files import tenant_from_path
from tallyspark.sources.shared_db import tenant_votes
from tallyspark.sources.stored_columns import to_declared


def test_tenant_from_file_name():
    assert tenant_from_path("file:/data/in/stimmung_0017.db") == "0017"
    assert tenant_from_path("/data/in/stimmung_GS-Nord.db") == "GS-Nord"
    assert tenant_from_path("/data/in/other.db") is None


def test_stored_columns_become_declared(spark):
    raw = spark.createDataFrame(
        [("a", "3", "1", "Nach Hause gehen", "2024-03-04 13:00:00", None, "2"),
         ("a", "4", None, "Ankunft in der Schule", "kaputt", "2024-03-04 13:20:00", "0")],
        "school_id string, id string, class_id string, phase string, started_at string, ended_at string, "
        "is_discarded string")
    got = to_declared(raw, "sessions")
    assert got.schema == schemas.SESSIONS
    rows = {r.session_id: r for r in got.collect()}
    assert rows[3].is_discarded is True and rows[4].is_discarded is False
    assert rows[3].started_at == ts("2024-03-04 13:00:00") and rows[4].started_at is None


def test_votes_take_the_tenant_of_their_session(spark):
    sessions = spark.createDataFrame([("a", 1, 1, "x", None, None, False), ("b", 2, 1, "x", None, None, False)],
                                     schemas.SESSIONS)
    votes = spark.createDataFrame([(None, 10, 1, "Gut", None), (None, 11, 2, "Gut", None), (None, 12, 9, "Gut", None)],
                                  schemas.VOTES)
    got = sorted((r.vote_id, r.school_id) for r in tenant_votes(votes, sessions).collect())
    assert got == [(10, "a"), (11, "b"), (12, None)]


def test_absent_columns_get_stored_defaults(spark):
    raw = spark.createDataFrame([("a", "7", "2", "Ankunft in der Schule")],
                                "school_id string, id string, class_id string, phase string")
    now = ts("2024-03-08 09:00:00")
    row = to_declared(raw, "sessions", now).first()
    assert row.started_at == now and row.ended_at is None and row.is_discarded is False
    logs = spark.createDataFrame([("a", "1", "Nach Hause gehen")], "school_id string, id string, phase string")
    assert tuple(to_declared(logs, "session_logs").first())[-3:] == (0, 0, 0)
