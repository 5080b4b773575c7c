"""Column names used by the kiosk application's own databases, mapped to ours.

The application stores ``id`` in every table; we name each id after its
table so that joins can use column lists. ``timestamp`` of the legacy
table becomes ``logged_at``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.schemas import TABLES

# Our column <- stored column, per table (only the renamed ones are listed).
RENAMED = {
    "classes": {"class_id": "id", "class_name": "name"},
    "sessions": {"session_id": "id"},
    "votes": {"vote_id": "id"},
    "session_logs": {"log_id": "id", "logged_at": "timestamp"},
}


# Columns the stored tables fill themselves when a row leaves them out:
# creation and event times default to the time of writing, the discard flag
# to false and legacy counts to 0.
NOW_DEFAULTS = {"created_at", "started_at", "voted_at", "logged_at"}
VALUE_DEFAULTS = {"is_discarded": False, "gut_count": 0, "mittel_count": 0, "schlecht_count": 0}


def to_declared(df: DataFrame, table: str, now: datetime | None = None) -> DataFrame:
    """Rename stored columns and cast them to the declared schema.

    Casts use ``try_cast``, so unparseable values become NULL instead of
    failing the load. A column the source lacks gets the stored table's
    default (``now`` for times, when given; false for the discard flag; 0
    for counts) or NULL. The discard flag is stored as an integer: any
    non-zero value is true.
    """
    renamed = RENAMED.get(table, {})
    cols = []
    for field in TABLES[table].fields:
        source = renamed.get(field.name, field.name)
        if source not in df.columns:
            if field.name in NOW_DEFAULTS and now is not None:
                default = F.lit(now.isoformat(sep=" ")).cast(field.dataType)
            elif field.name in VALUE_DEFAULTS:
                default = F.lit(VALUE_DEFAULTS[field.name]).cast(field.dataType)
            else:
                default = F.lit(None).cast(field.dataType)
            cols.append(default.alias(field.name))
        elif field.name == "is_discarded":
            flag = F.col(source).cast("string")
            cols.append(
                F.when(flag.isNull(), F.lit(None).cast("boolean"))
                .when(flag.isin("true", "false"), flag.try_cast("boolean"))
                .otherwise(flag.try_cast("bigint") != 0)
                .alias(field.name)
            )
        else:
            cols.append(F.col(source).cast("string").try_cast(field.dataType).alias(field.name)
                        if field.dataType.typeName() != "string"
                        else F.col(source).cast("string").alias(field.name))
    return df.select(*cols)
