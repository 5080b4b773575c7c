"""Archives round trip, and merging sorted runs. The pages are made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tallyspark.llm import warc

BIG = "<p>" + "same " * 40


def test_round_trip(spark, tmp_path):
    tricky = f"a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n{'é' * 80}"
    pages = [(9, "http://b.example/x", BIG), (4, "https://www.a.example/y?q=1", BIG), (5, None, BIG), (1, "http://a.example/", "tiny"), (2, "http://a.example/", "tiny"),
             (3, "http://a.example:8080/z\r\nX: 1", tricky), (6, "not a [url", None), (7, "", ""), (8, "http://b.example/x", tricky)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    warc.write_archives(df, str(tmp_path / "a"))
    rows = warc.capture_history(spark, str(tmp_path / "a")).collect()
    first = {hashlib.sha256(BIG.encode()).hexdigest(): 4, hashlib.sha256(tricky.encode()).hexdigest(): 3}
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    for i, _, html in pages:
        raw = (html or "").encode()
        digest = hashlib.sha256(raw).hexdigest()
        origin = first.get(digest, i)
        assert got[i] == (len(raw), digest, "response" if origin == i else "revisit", None if origin == i else origin)
    keys = [(r.url_key, r.captured_at) for r in rows]
    assert keys == sorted(keys)


def test_dates_order_a_history(spark, tmp_path):
    df = spark.createDataFrame([(i, "http://a.example/", f"{i}", f"20{30 - i}-01-01T00:00:00Z") for i in range(9)], "page_id long, url string, html string, at string")
    warc.write_archives(df.repartition(4), str(tmp_path / "a"), date=F.col("at"))
    assert [r.page_id for r in warc.capture_history(spark, str(tmp_path / "a")).collect()] == list(range(8, -1, -1))


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert warc.capture_history(spark, str(tmp_path / "a")).count() == 0


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for n in (1, 2, 3, 7, 50):
        keys = [(rng.randint(0, 40),) for _ in range(n * 5)]
        assert [keys[i] for i in warc.merge_order(keys)] == sorted(keys)
        runs = [sorted(rng.choices(range(99), k=rng.randint(0, 6))) for _ in range(n)]
        assert list(warc.LoserTree(runs)) == sorted(x for r in runs for x in r)
    assert warc.merge_order([]) == []


def test_url_keys():
    assert warc.url_key("https://www.A.example.com:443/p?q=1#top") == "com,example,a)/p?q=1"
    assert warc.url_key("http://a.example:81") == "example,a:81)/"
    assert warc.url_key(None) == ""
