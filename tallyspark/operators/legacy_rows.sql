-- Raw legacy rows of known schools.
SELECT school_id, log_id, logged_at, phase, gut_count, mittel_count, schlecht_count
FROM session_logs WHERE school_id IS NOT NULL
