"""Display order of the reports, applied on request.

Reports return unordered DataFrames: most feed other steps, and order is
lost in any shuffle. A page that shows a report sorts it last, with ties
broken by id or name so the order is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEWEST_SESSION_FIRST = ["school_id", "-started_at", "session_id"]

# Report name -> sort keys; a minus sorts down, with NULL last.
DISPLAY_ORDER: dict[str, list[str]] = {
    "class_list": ["school_id", "position"],
    "active_sessions": NEWEST_SESSION_FIRST,
    "closed_sessions": NEWEST_SESSION_FIRST,
    "session_history": NEWEST_SESSION_FIRST,
    "vote_facts": ["school_id", "-voted_at", "vote_id"],
    "class_totals": ["school_id", "-last_voted_at", "class_name"],
    "daily_vote_counts": ["school_id", "date", "vote"],
    "phase_vote_counts": ["school_id", "phase", "vote"],
    "class_vote_counts": ["school_id", "class_name", "vote"],
    "filter_options": ["school_id", "dimension", "value"],
    "top_bad_classes": ["school_id", "rank"],
    "school_ranking": ["rank", "school_id"],
}


def display_order(df: DataFrame, report: str) -> DataFrame:
    """Sort a report for display (a range-partitioned global sort)."""
    keys = DISPLAY_ORDER[report]
    return df.orderBy(*[F.col(k[1:]).desc_nulls_last() if k[0] == "-" else F.col(k) for k in keys])
