-- Classes with at least two open sessions.
SELECT school_id, class_id, count(*) AS open_count, min(started_at) AS oldest_start,
       max(started_at) AS newest_start, min(session_id) AS oldest_session_id
FROM sessions
WHERE ended_at IS NULL AND is_discarded = false AND class_id IS NOT NULL
GROUP BY school_id, class_id HAVING count(*) >= 2
