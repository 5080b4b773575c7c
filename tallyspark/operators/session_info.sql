-- Requested sessions in any state with their class name.
WITH requested AS (
    SELECT DISTINCT school_id, session_id FROM session_requests WHERE session_id IS NOT NULL
)
SELECT s.school_id, s.session_id, s.phase, s.started_at, c.class_name
FROM sessions s
JOIN requested r ON r.school_id = s.school_id AND r.session_id = s.session_id
LEFT JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
