"""Quality reports, name conflicts and the approximate queries against brute force."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

from tallyspark import jobs
from tallyspark.operators import quality as Q
from tallyspark.sources import schemas
from tallyspark.sources.tables import load_tables


def test_class_name_conflicts_brute_force(spark, small_dir):
    # Names made up for the test: composed and decomposed umlauts, case, outer and inner spaces.
    rows = [
        ("s", 1, "Ö-Kurs", None), ("s", 2, "Ö-kurs ", None), ("s", 3, "　ö-KURS", None),
        ("s", 4, "5a", None), ("s", 5, "5 a", None), ("s", 6, "5A\t", None), ("s", 7, "Straße", None),
        ("s", 8, "STRASSE", None), ("t", 1, "5a", None),
    ]
    df = spark.createDataFrame(rows, schemas.CLASSES)
    got = {(r.school_id, r.norm_name): (r.class_count, list(r.class_ids), r.variants)
           for r in Q.class_name_conflicts(df).collect()}
    groups = defaultdict(list)
    for school, cid, name, _ in rows:
        groups[(school, unicodedata.normalize("NFC", name.strip()).casefold())].append((cid, name))
    want = {k: (len(v), sorted(c for c, _ in v), len({n for _, n in v})) for k, v in groups.items() if len(v) >= 2}
    assert got == want
    assert ("s", "5 a") not in got  # inner spaces split a group


def exact_quantile(sizes, q):
    ordered = sorted(sizes)
    need = math.ceil(q * len(ordered))
    return ordered[max(need, 1) - 1]


def test_session_size_quantiles_within_rank_tolerance(spark, small_dir):
    t = load_tables(spark, small_dir)
    got = {(r.school_id, r.phase): r for r in jobs.approx_session_size_quantiles(spark, small_dir).collect()}
    closed = t.sessions.where("ended_at IS NOT NULL AND is_discarded = false")
    counts = {(r.school_id, r.session_id): r["count"] for r in t.votes.groupBy("school_id", "session_id").count().collect()}
    sizes = defaultdict(list)
    for r in closed.collect():
        sizes[(r.school_id, r.phase)].append(counts.get((r.school_id, r.session_id), 0))
    assert set(got) == set(sizes)
    for key, values in sizes.items():
        ordered = sorted(values)
        n = len(ordered)
        tol = max(1, math.ceil(0.01 * n))
        assert got[key].sessions == n
        for q, value in ((0.5, got[key].p50), (0.9, got[key].p90)):
            exact_rank = max(math.ceil(q * n), 1)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol, (key, q)


def test_voting_classes_estimate(spark, small_dir):
    got = {(r.school_id, r.month): r.classes_estimate for r in jobs.approx_voting_classes_per_month(spark, small_dir).collect()}
    facts = jobs.vote_facts(spark, small_dir).where("voted_at IS NOT NULL")
    exact = {}
    for r in facts.selectExpr("school_id", "trunc(date, 'month') AS month", "class_id").distinct().groupBy(
            "school_id", "month").count().collect():
        exact[(r.school_id, r.month)] = r["count"]
    assert set(got) == set(exact)
    close = sum(1 for k, v in exact.items() if abs(got[k] - v) <= 0.05 * v)
    assert close >= 0.95 * len(exact) and min(got.values()) >= 1
