"""A keyed table kept as a change log of micro-batches.

Each batch writes only the rows whose key changed, under
``since=<base>/batch=<id>``, where the base is the last full one; rewriting the same batch id replaces its folder, so a batch replayed after
a failure leaves the same state. The current table is the latest row per
key.

Every so often a batch is written as a *base*: the whole current table,
plus a one-row marker under ``_bases/batch=<id>``. Readers take the latest
base before the point they read at and only list and read its folder, so
reads stay proportional to the data since the last base. Nothing is deleted.

This is how update-mode streaming aggregates and incremental refreshes are
stored on plain Parquet, which has no MERGE.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"
BASES = "_bases"


def batch_path(path: str, batch_id: int, base: int = 0) -> str:
    return f"{path.rstrip('/')}/since={base}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, base: int = 0) -> None:
    """Store the changed rows of one batch; a rerun of the batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id, base))


def _log_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH, LongType(), True)])


def _read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def read_log(
    spark: SparkSession, path: str, schema: StructType, before_batch: int | None = None
) -> DataFrame:
    """Logged rows with their batch id, from the latest base on; an absent log reads as empty."""
    base = 0
    bases = _read_or_none(spark, f"{path.rstrip('/')}/{BASES}", StructType([StructField(BATCH, LongType())]))
    if bases is not None:
        if before_batch is not None:
            bases = bases.where(F.col(BATCH) < F.lit(before_batch))
        base = bases.agg(F.coalesce(F.max(BATCH), F.lit(0))).first()[0]
    log = _read_or_none(spark, f"{path.rstrip('/')}/since={base}", _log_schema(schema))
    if log is None:
        return spark.createDataFrame([], _log_schema(schema))
    return log if before_batch is None else log.where(F.col(BATCH) < F.lit(before_batch))


def read_latest(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: list[str],
    before_batch: int | None = None,
    only_keys: DataFrame | None = None,
) -> DataFrame:
    """The table as of the latest batch (or as of just before ``before_batch``).

    With ``only_keys``, only those keys are looked up: the log is semi-joined
    with them before the latest row per key is taken, so a batch that touches
    few keys shuffles only their rows.
    """
    log = read_log(spark, path, schema, before_batch)
    if only_keys is not None:
        log = log.join(only_keys.select(*keys).distinct(), keys, "left_semi")
    values = [f.name for f in schema.fields if f.name not in keys]
    if not values:
        return log.select(*keys).distinct()
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values]).select(
        *[f.name for f in schema.fields]
    )


def write_base(
    spark: SparkSession,
    changed: DataFrame,
    path: str,
    batch_id: int,
    schema: StructType,
    keys: list[str],
) -> None:
    """Write batch ``batch_id`` as the whole table after applying ``changed``, and mark it a base."""
    prior = read_latest(spark, path, schema, keys, before_batch=batch_id)
    whole = prior.join(changed.select(*keys), keys, "left_anti").unionByName(changed.select(*prior.columns))
    write_batch(whole, path, batch_id, base=batch_id)
    spark.createDataFrame([(batch_id,)], StructType([StructField(BATCH, LongType())])).write.mode(
        "overwrite"
    ).parquet(f"{path.rstrip('/')}/{BASES}/{BATCH}={batch_id}")


def log_batch(
    spark: SparkSession,
    changed: DataFrame,
    path: str,
    batch_id: int,
    keys: list[str],
    base_every: int | None = None,
) -> None:
    """Log one batch of changed rows, writing a base every ``base_every`` batches."""
    if base_every and batch_id > 0 and batch_id % base_every == 0:
        write_base(spark, changed, path, batch_id, changed.schema, keys)
    else:
        write_batch(changed, path, batch_id, batch_id - batch_id % base_every if base_every else 0)
