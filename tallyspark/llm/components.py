"""Connected components of a graph given as links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.plans.storage import cut_lineage


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Points each node's neighbours at the node's smallest neighbour.

    ``larger_only``: move the larger neighbours; otherwise the smaller ones and the node itself.
    """
    if larger_only:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.filter("a != b").distinct()


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Per linked node: the node ``a`` and the smallest node ``b`` of its component.

    ``links`` has two columns. Each pass halves the paths, roughly, and is
    written to ``folder``, which all executors must reach. Roots are left out.
    """
    spark = links.sparkSession
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct()
    now = cut_lineage(spark, now, f"{folder}/0")
    seen = None
    for step in range(1, 200):
        # Stars at their smallest node are a fixed point: each node has one link and no root has any.
        now = cut_lineage(spark, _towards_smallest(_towards_smallest(now, True), False), f"{folder}/{step}")
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now
        seen = mark
    raise RuntimeError("the components did not settle")
