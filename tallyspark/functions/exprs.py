"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.labels import (
    COUNT_COLUMNS,
    UNICODE_WHITESPACE,
    VOTE_LABELS,
)


def label_counts(vote: str | Column = "vote") -> list[Column]:
    """`gut_count, mittel_count, schlecht_count`: rows whose label is exactly one of the three."""
    v = F.col(vote) if isinstance(vote, str) else vote
    return [
        F.count_if(v == F.lit(label)).alias(name)
        for label, name in zip(VOTE_LABELS, COUNT_COLUMNS)
    ]


def summed_counts(columns=COUNT_COLUMNS) -> list[Column]:
    """Re-aggregate count columns; a group always yields a number, never NULL."""
    return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns]


def known_total(columns=COUNT_COLUMNS) -> Column:
    """Sum of the three label counts (NULL counts as 0)."""
    total = F.lit(0).cast("bigint")
    for c in columns:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total


def share(count: str | Column, total: str | Column) -> Column:
    """count / total * 100 rounded to one decimal like Python's round().

    Python rounds half to even on the exact binary value of the double;
    ``format_number`` does the same, whereas ``round`` and ``bround`` differ
    on some ties. NULL when the total is 0 (``try_divide``).
    """
    n = F.col(count) if isinstance(count, str) else count
    t = F.col(total) if isinstance(total, str) else total
    text = F.format_number(F.try_divide(n, t) * F.lit(100), 1)
    return F.regexp_replace(text, ",", "").cast("double")


def share_or_zero(count: str | Column, total: str | Column) -> Column:
    """Like :func:`share`, but 0.0 when the total is 0."""
    return F.coalesce(share(count, total), F.lit(0.0))


def strip_whitespace(column: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, as Python's str.strip()."""
    c = F.col(column) if isinstance(column, str) else column
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def loose_tenant(column: str | Column) -> Column:
    """Tenant id as users type it: stripped and lower-cased."""
    return F.lower(strip_whitespace(column))


def is_open() -> Column:
    """Session is open: no end time and not discarded (NULL flag is not open)."""
    return F.col("ended_at").isNull() & (F.col("is_discarded") == F.lit(False))


def is_closed() -> Column:
    """Session is closed: has an end time and is not discarded."""
    return F.col("ended_at").isNotNull() & (F.col("is_discarded") == F.lit(False))


def not_discarded() -> Column:
    """Session counts for reports: flag is false; NULL (unknown state) does not."""
    return F.col("is_discarded") == F.lit(False)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def whole_units(start: str | Column, end: str | Column, seconds: int) -> Column:
    """Whole units of ``seconds`` between two wall-clock times, rounded towards zero.

    ``timestamp_diff`` would read them in the session's time zone and gain or
    lose an hour at a clock change.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return ((b - a).cast("interval second").cast("decimal(18,6)") / F.lit(seconds)).cast("bigint")
