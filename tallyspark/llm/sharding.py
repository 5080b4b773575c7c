"""Cutting a table into shards of bounded size by extendible hashing.

A directory is indexed by the first bits of a key's hash. A bucket over the
byte limit is split on the next bit, its neighbours are left as they are. The
directory is found from byte counts per hash prefix, so no row moves until its
shard is known, and only buckets over the limit are counted at more bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.plans.storage import cut_lineage, run_folder

#: The usual size of a shard that training loaders read.
SHARD_BYTES = 64 << 20
#: Bits by which buckets over the limit are refined in one count.
STEP_BITS = 8
HASH_BITS = 64


def _prefix(hashed: Column, bits: Column | int) -> Column:
    """The first ``bits`` of a hash, the others cleared."""
    bits = bits if isinstance(bits, Column) else F.lit(bits)
    cleared = F.expr("shiftleft(-1L, 1)")
    mask = F.call_function("shiftleft", cleared, (F.lit(HASH_BITS - 1) - bits).cast("int"))
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(hashed.bitwiseAND(mask))


def directory(sized: DataFrame, limit: int) -> DataFrame:
    """The shards for rows with ``hash`` and ``bytes``: ``prefix``, ``depth`` in bits, ``shard_bytes``, ``shard_rows``.

    A shard is over the limit only if all its rows share one hash: one large
    row, or repeats of one key.
    """
    shards, open_rows, depth = [], sized, 0
    while True:
        deepest = min(depth + STEP_BITS, HASH_BITS)
        cells = open_rows.groupBy(_prefix(F.col("hash"), deepest).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"),
            F.min("hash").alias("low"), F.max("hash").alias("high"),
        )
        # Every bucket on the way from the last depth to this one, with its size.
        levels = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(F.col("cell"), d).alias("prefix")) for d in range(depth, deepest + 1)])
        buckets = cells.select("*", F.explode(levels).alias("at")).groupBy("at").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"), F.min("low").alias("low"), F.max("high").alias("high"),
        ).select("at.depth", "at.prefix", "shard_bytes", "shard_rows", ((F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high"))).alias("fits"))
        parent = buckets.filter(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        below = buckets.filter(F.col("depth") > depth).withColumn("parent", _prefix(F.col("prefix"), F.col("depth") - 1))
        split = below.join(parent, ["depth", "parent"], "left_semi").drop("parent")
        if depth == 0:
            split = split.unionByName(buckets.filter("depth = 0"))
        split = cut_lineage(sized.sparkSession, split, run_folder(sized.sparkSession, "shard_directory"))
        shards.append(split.filter("fits").drop("fits"))
        over = split.filter((F.col("depth") == deepest) & ~F.col("fits")).select("prefix")
        if over.isEmpty():
            return reduce(DataFrame.unionByName, shards)
        open_rows = open_rows.join(over, _prefix(F.col("hash"), deepest) == over["prefix"], "left_semi")
        depth = deepest


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """Per row: its id, text bytes, and its shard's name (hash bits), bytes and rows.

    Every shard holds ``limit`` bytes of text at most, unless a single text
    is larger. Rows of one id stay together, unless the id is repeated or null
    and its rows exceed the limit: those are spread. A null text has no bytes. The first shard of a table that fits
    one is named by the empty string.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64(F.col(id_col)).alias("own"), F.monotonically_increasing_id().alias("row"),
    )
    # At most one id for every ``limit`` bytes of the table.
    large = sized.groupBy("own").agg(F.sum("bytes").alias("held"), F.count(F.lit(1)).alias("rows")).filter((F.col("held") > limit) & (F.col("rows") > 1))
    sized = sized.join(large.select("own", F.lit(True).alias("spread")), "own", "left").select(
        "id", "bytes", F.when(F.col("spread"), F.xxhash64("own", "row")).otherwise(F.col("own")).alias("hash")
    )
    sized = cut_lineage(spark, sized, run_folder(spark, "shard_sizes"))
    shards = directory(sized, limit)
    shallow = shards.agg(F.min("depth")).first()[0] or 0
    # All shards below one prefix of the shallowest depth: a handful, as hashes are even.
    entry = F.struct("depth", "prefix", "shard_bytes", "shard_rows")
    entries = shards.groupBy(_prefix(F.col("prefix"), shallow).alias("slot")).agg(F.collect_list(entry).alias("entries"))
    placed = sized.join(entries, _prefix(F.col("hash"), shallow) == F.col("slot"))
    at = F.filter("entries", lambda e: _prefix(F.col("hash"), e["depth"]) == e["prefix"])[0]
    return placed.select("id", "bytes", at.alias("at")).select(
        F.col("id").alias(id_col), "bytes",
        F.expr("left(lpad(conv(hex(at.prefix), 16, 2), 64, '0'), at.depth)").alias("shard"),
        "at.shard_bytes", "at.shard_rows",
    )
