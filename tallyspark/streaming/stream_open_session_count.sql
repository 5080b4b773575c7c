-- Open sessions per school from lifecycle events.
WITH s AS (
    SELECT school_id, session_id, bool_or(kind = 'open') AS opened, bool_or(kind IN ('close', 'discard')) AS ended
    FROM poll_events GROUP BY school_id, session_id
)
SELECT school_id, count(*) FILTER (WHERE NOT ended) AS open_sessions
FROM s WHERE opened GROUP BY school_id
