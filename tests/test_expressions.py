"""The shared expressions agree with Python's own rules on every input tried."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions.exprs import share, strip_whitespace


def test_share_rounds_like_python(spark):
    limit = 400
    pairs = spark.range(1, limit + 1).select(
        F.col("id").alias("total"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("id"))).alias("n")
    )
    got = pairs.select("n", "total", share("n", "total").alias("pct")).collect()
    assert len(got) == limit * (limit + 3) // 2
    wrong = [(r.n, r.total, r.pct) for r in got if r.pct != round(r.n / r.total * 100, 1)]
    assert wrong == []


def test_share_of_zero_total_is_null(spark):
    assert spark.range(1).select(share(F.lit(0), F.lit(0)).alias("p")).first().p is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=12), min_size=1, max_size=20))
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(strip_whitespace("s").alias("t")).collect()]
    assert got == [t.strip() for t in texts]
