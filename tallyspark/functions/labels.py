"""Stored values with a fixed meaning in the poll data.

The poll stores German labels. These strings are part of the stored data
and must match the stored values exactly (case and spaces matter).
"""

# The three vote labels: good, neutral, bad.
GUT = "Gut"
MITTEL = "Mittel"
SCHLECHT = "Schlecht"
VOTE_LABELS = (GUT, MITTEL, SCHLECHT)

# The two session phases: arriving at school, going home.
ARRIVAL = "Ankunft in der Schule"
GOING_HOME = "Nach Hause gehen"
PHASES = (ARRIVAL, GOING_HOME)

# Class label shown when a session's class row is gone, NULL or empty.
UNKNOWN_CLASS = "Unbekannte Klasse"

# Class label given to legacy rows, which predate classes.
LEGACY_CLASS = "Alte Daten (vor Klassenstruktur)"

# Count column for each label, in label order.
COUNT_COLUMNS = ("gut_count", "mittel_count", "schlecht_count")

# Every character that Python's str.isspace() accepts; str.strip() removes
# exactly these, which Spark's trim() does not (it removes only spaces).
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())
