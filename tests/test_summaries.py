"""Date ranges answered from daily summaries against a count over the votes."""

from __future__ import annotations

import random
from datetime import date, timedelta

from compare import duckdb_rows
from tallyspark import jobs
from tallyspark.plans import summaries
from tallyspark.sources.tables import load_tables

ROUNDS = """
SELECT v.school_id, CAST(v.voted_at AS DATE) AS date, s.class_id, count(*) AS size
FROM votes v
JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND NOT s.is_discarded
JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
WHERE v.voted_at IS NOT NULL
GROUP BY v.school_id, v.session_id, date, s.class_id
"""


def expected(rounds: list[tuple], ranges: list[tuple]) -> dict:
    found: dict = {}
    for school, day, class_id, size in rounds:
        for start, end in ranges:
            if start <= day <= end:
                found.setdefault((school, start, end), []).append((size, class_id))
    at = lambda sizes, q: next(s for i, s in enumerate(sizes, 1) if i >= q * len(sizes))
    return {
        key: (sum(s for s, _ in rows), len(rows), at(sorted(s for s, _ in rows), 0.5), at(sorted(s for s, _ in rows), 0.9), len({c for _, c in rows}))
        for key, rows in found.items()
    }


def check(found, wanted: dict) -> None:
    rows = {(r.school_id, r.start_date, r.end_date): r for r in found.collect()}
    assert rows.keys() == wanted.keys()
    assert {k: (r.votes, r.rounds, r.p50, r.p90) for k, r in rows.items()} == {k: w[:4] for k, w in wanted.items()}
    near = [abs(r.classes_estimate - wanted[k][4]) <= 0.05 * wanted[k][4] for k, r in rows.items()]
    assert sum(near) >= 0.95 * len(near)


def test_ranges_from_summaries(spark, small_dir, scratch):
    rounds = duckdb_rows(small_dir, ROUNDS)[1]
    last = max(r[1] for r in rounds)
    check(jobs.range_sketches(spark, small_dir), expected(rounds, [(last - timedelta(days=n - 1), last) for n in (7, 30, 365)]))

    rng = random.Random(6)
    starts = [date(2023, 8, 1) + timedelta(days=rng.randrange(700)) for _ in range(12)]
    ranges = [(s, s + timedelta(days=rng.randrange(200))) for s in starts] + [(last, last - timedelta(days=1))]
    check(summaries.range_sketches(spark, load_tables(spark, small_dir), f"{scratch}/s", ranges), expected(rounds, ranges))
