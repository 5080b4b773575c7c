-- Sessions after a batch of close requests.
WITH ends AS (
    SELECT school_id, session_id, max(event_time) AS t, bool_or(action = 'discard') AS d
    FROM session_requests WHERE action IN ('close') AND session_id IS NOT NULL
    GROUP BY school_id, session_id
)
SELECT s.school_id, s.session_id, s.class_id, s.phase, s.started_at,
       coalesce(e.t, s.ended_at) AS ended_at, s.is_discarded
FROM sessions s LEFT JOIN ends e USING (school_id, session_id)
