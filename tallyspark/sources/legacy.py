"""Legacy per-session counts: scanning them and importing raw spreadsheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.labels import COUNT_COLUMNS, LEGACY_CLASS, PHASES

# Columns a legacy sheet must carry to be importable.
SHEET_COLUMNS = ("phase", "gut_count", "mittel_count", "schlecht_count", "timestamp")

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss with an optional fraction.
SHEET_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"


def read_legacy_sheet(spark, path: str) -> DataFrame:
    """A raw legacy sheet exported as CSV with a header row, every column read as text.

    Nothing is inferred: counts and times are parsed later, so a bad cell
    becomes NULL in that row instead of failing the read.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def legacy_log_scan(session_logs: DataFrame) -> DataFrame:
    """Every legacy row with its calendar date and the fixed legacy class label."""
    return session_logs.select(
        "school_id",
        "log_id",
        "logged_at",
        "phase",
        *COUNT_COLUMNS,
        F.to_date("logged_at").alias("date"),
        F.lit(LEGACY_CLASS).alias("class_name"),
    )


def parse_sheet_time(text: str | Column) -> Column:
    """Timestamp from sheet text in the accepted form; anything else gives NULL.

    The pattern gate rejects other layouts; ``try_cast`` then rejects
    impossible dates and times such as 2022-02-30 or 25:00:00.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(
        c.rlike(SHEET_TIME_PATTERN),
        F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"),
    )


def check_sheet_columns(columns: list[str]) -> None:
    """Fail before anything is appended if the sheet lacks a required column."""
    missing = [c for c in SHEET_COLUMNS if c not in columns]
    if missing:
        raise ValueError(f"legacy sheet lacks required columns: {', '.join(missing)}")


def sheet_to_logs(sheet: DataFrame, session_logs: DataFrame) -> DataFrame:
    """New session_logs rows for every sheet row, with fresh ids above the current maximum.

    Identical sheet rows stay separate. Extra columns are dropped. Ids are
    the table's maximum plus a unique positive number from
    ``monotonically_increasing_id``: distinct and above every stored id, and
    assigned inside each task, with no global ordering step.
    """
    check_sheet_columns(sheet.columns)
    base = session_logs.select(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    rows = sheet.select(
        F.col("school_id").cast("string").alias("school_id"),
        F.col("phase").cast("string").alias("phase"),
        *[F.col(c).cast("string").try_cast("bigint").alias(c) for c in COUNT_COLUMNS],
        parse_sheet_time(F.col("timestamp").cast("string")).alias("logged_at"),
        (F.monotonically_increasing_id() + F.lit(1)).alias("_n"),
    )
    return rows.select(
        "school_id",
        (base + F.col("_n")).alias("log_id"),
        "logged_at",
        "phase",
        *COUNT_COLUMNS,
    )


def validate_legacy_sheet(sheet: DataFrame) -> DataFrame:
    """Sheet rows that break a rule, each with one boolean per rule.

    Identical input rows give identical output rows.
    """
    typed = sheet.select(
        "school_id",
        "phase",
        *[F.col(c).cast("string").try_cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.col("timestamp").cast("string").alias("timestamp"),
    )
    counts = [F.col(c) for c in COUNT_COLUMNS]
    flagged = typed.select(
        "school_id",
        "phase",
        *COUNT_COLUMNS,
        "timestamp",
        parse_sheet_time("timestamp").isNull().alias("bad_time"),
        (F.col("phase").isNull() | ~F.col("phase").isin(*PHASES)).alias("bad_phase"),
        F.greatest(*[c.isNull() for c in counts]).alias("null_count"),
        F.coalesce(F.greatest(*[c < 0 for c in counts]), F.lit(False)).alias("negative_count"),
    )
    return flagged.withColumn(
        "_bad",
        F.col("bad_time") | F.col("bad_phase") | F.col("null_count") | F.col("negative_count"),
    )
