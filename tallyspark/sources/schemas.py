"""Declared schemas of the poll tables. Tables are always read with these, never inferred."""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CLASSES = _schema(
    ("school_id", StringType()),
    ("class_id", LongType()),
    ("class_name", StringType()),
    ("created_at", TimestampNTZType()),
)

SESSIONS = _schema(
    ("school_id", StringType()),
    ("session_id", LongType()),
    ("class_id", LongType()),
    ("phase", StringType()),
    ("started_at", TimestampNTZType()),
    ("ended_at", TimestampNTZType()),
    ("is_discarded", BooleanType()),
)

VOTES = _schema(
    ("school_id", StringType()),
    ("vote_id", LongType()),
    ("session_id", LongType()),
    ("vote", StringType()),
    ("voted_at", TimestampNTZType()),
)

SESSION_LOGS = _schema(
    ("school_id", StringType()),
    ("log_id", LongType()),
    ("logged_at", TimestampNTZType()),
    ("phase", StringType()),
    ("gut_count", LongType()),
    ("mittel_count", LongType()),
    ("schlecht_count", LongType()),
)

LEGACY_IMPORT = _schema(
    ("school_id", StringType()),
    ("phase", StringType()),
    ("gut_count", LongType()),
    ("mittel_count", LongType()),
    ("schlecht_count", LongType()),
    ("timestamp", StringType()),
    ("klasse", StringType()),
    ("bemerkung", StringType()),
)

CLASS_REQUESTS = _schema(
    ("school_id", StringType()),
    ("action", StringType()),
    ("class_name", StringType()),
    ("class_id", LongType()),
    ("event_time", TimestampNTZType()),
)

SESSION_REQUESTS = _schema(
    ("school_id", StringType()),
    ("action", StringType()),
    ("class_id", LongType()),
    ("phase", StringType()),
    ("session_id", LongType()),
    ("event_time", TimestampNTZType()),
)

POLL_EVENTS = _schema(
    ("school_id", StringType()),
    ("session_id", LongType()),
    ("kind", StringType()),
    ("class_id", LongType()),
    ("phase", StringType()),
    ("vote", StringType()),
    ("event_time", TimestampNTZType()),
)

TABLES = {
    "classes": CLASSES,
    "sessions": SESSIONS,
    "votes": VOTES,
    "session_logs": SESSION_LOGS,
    "legacy_import": LEGACY_IMPORT,
    "class_requests": CLASS_REQUESTS,
    "session_requests": SESSION_REQUESTS,
    "poll_events": POLL_EVENTS,
}

# Columns that must be filled for a row to be kept by conform_table.
REQUIRED = {
    "classes": ("school_id", "class_id", "class_name"),
    "sessions": ("school_id", "session_id", "phase"),
    "votes": ("school_id", "vote_id", "vote"),
    "session_logs": ("school_id", "log_id"),
}

# Primary key of each stored table.
KEYS = {
    "classes": ("school_id", "class_id"),
    "sessions": ("school_id", "session_id"),
    "votes": ("school_id", "vote_id"),
    "session_logs": ("log_id",),
}
