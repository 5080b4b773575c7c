"""Restricting tables to chosen tenants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.labels import UNICODE_WHITESPACE


def normalize_school_ids(school_ids: list[str] | None) -> list[str]:
    """Tenant ids as typed by users: stripped of white space and lower-cased."""
    return sorted({s.strip(UNICODE_WHITESPACE).lower() for s in (school_ids or []) if s is not None})


def for_schools(df: DataFrame, school_ids: list[str] | None) -> DataFrame:
    """Rows of the chosen schools; no list (or an empty one) keeps every row.

    Stored ids are compared as stored, never folded, so ``0017`` stays text.
    The predicate is a plain IN list and reaches the Parquet scan.
    """
    wanted = normalize_school_ids(school_ids)
    if not wanted:
        return df
    return df.where(F.col("school_id").isin(wanted))
