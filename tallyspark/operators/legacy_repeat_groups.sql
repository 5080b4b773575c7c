-- Legacy rows repeated in every value but the id.
SELECT school_id, logged_at, phase, gut_count, mittel_count, schlecht_count,
       count(*) AS copies, min(log_id) AS first_log_id, max(log_id) AS last_log_id
FROM session_logs
GROUP BY school_id, logged_at, phase, gut_count, mittel_count, schlecht_count
HAVING count(*) >= 2
