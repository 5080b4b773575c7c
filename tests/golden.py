"""A small hand-made poll data set whose results were worked out by hand.

Two schools share ids and a class name; one class never gets a vote, one
has two open sessions, one was deleted; there is a discarded session with a
vote cast after the discard, an unknown label, a vote on the next day and a
legacy-only school.
"""

from __future__ import annotations

from datetime import datetime

from tallyspark.functions.labels import ARRIVAL as ARR
from tallyspark.functions.labels import GOING_HOME as DEP
from tallyspark.sources import schemas
from tallyspark.sources.tables import PollTables


def ts(text: str | None):
    return None if text is None else datetime.fromisoformat(text)


CREATED = ts("2024-03-01 00:00:00")

CLASSES = [
    ("a", 1, "5a", CREATED),
    ("a", 2, "10b", CREATED),
    ("a", 3, "Ö-Kurs", CREATED),  # never gets a vote
    ("a", 4, "5a", CREATED),  # same name as class 1
    ("b", 1, "5a", CREATED),  # same id and name in another school
]

SESSIONS = [
    ("a", 1, 1, ARR, ts("2024-03-04 07:50:00"), ts("2024-03-04 08:10:00"), False),
    ("a", 2, 1, DEP, ts("2024-03-04 13:00:00"), ts("2024-03-04 13:20:00"), False),
    ("a", 3, 2, ARR, ts("2024-03-05 07:50:00"), None, False),  # open
    ("a", 4, 2, DEP, ts("2024-03-05 23:50:00"), None, False),  # second open session of class 2
    ("a", 5, 3, ARR, ts("2024-03-05 07:55:00"), ts("2024-03-05 08:00:00"), False),  # no votes
    ("a", 6, 1, ARR, ts("2024-03-06 07:50:00"), ts("2024-03-06 07:52:00"), True),  # discarded
    ("a", 7, 9, DEP, ts("2024-03-06 13:00:00"), ts("2024-03-06 13:10:00"), False),  # class deleted
    ("a", 8, 9, ARR, ts("2024-03-07 07:50:00"), None, False),  # open, class deleted, no votes
    ("a", 9, 4, ARR, ts("2024-03-07 07:45:00"), ts("2024-03-07 08:00:00"), False),
    ("b", 1, 1, ARR, ts("2024-03-04 07:50:00"), ts("2024-03-04 08:10:00"), False),
]

VOTES = [
    ("a", 1, 1, "Gut", ts("2024-03-04 07:51:00")),
    ("a", 2, 1, "Gut", ts("2024-03-04 07:51:00")),  # repeated tap
    ("a", 3, 1, "Mittel", ts("2024-03-04 07:52:00")),
    ("a", 4, 1, "Schlecht", ts("2024-03-04 07:53:00")),
    ("a", 5, 2, "Gut", ts("2024-03-04 13:01:00")),
    ("a", 6, 2, "gut", ts("2024-03-04 13:02:00")),  # unknown label
    ("a", 7, 3, "Mittel", ts("2024-03-05 07:51:00")),
    ("a", 8, 4, "Schlecht", ts("2024-03-06 00:01:00")),  # the day after the session began
    ("a", 9, 6, "Gut", ts("2024-03-06 07:55:00")),  # cast after the discard
    ("a", 10, 7, "Schlecht", ts("2024-03-06 13:01:00")),  # class deleted
    ("a", 11, 9, "Gut", ts("2024-03-07 08:30:00")),  # cast after closing
    ("b", 1, 1, "Schlecht", ts("2024-03-04 07:51:00")),
]

SESSION_LOGS = [
    ("a", 1, ts("2023-11-06 08:00:00"), ARR, 1, 3, 2),
    ("a", 2, ts("2023-11-07 08:00:00"), None, None, 1, 1),  # NULL phase and count
    ("c", 3, ts("2023-11-06 13:00:00"), DEP, 0, 0, 0),  # legacy-only school with zero votes
]


def golden_tables(spark) -> PollTables:
    return PollTables(
        classes=spark.createDataFrame(CLASSES, schemas.CLASSES),
        sessions=spark.createDataFrame(SESSIONS, schemas.SESSIONS),
        votes=spark.createDataFrame(VOTES, schemas.VOTES),
        session_logs=spark.createDataFrame(SESSION_LOGS, schemas.SESSION_LOGS),
    )
