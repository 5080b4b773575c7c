-- Open sessions with class name (or the unknown-class label) and vote counts.
WITH per_session AS (
    SELECT school_id, session_id, CAST(count(*) FILTER (WHERE vote = 'Gut') AS BIGINT) AS gut_count,
           CAST(count(*) FILTER (WHERE vote = 'Mittel') AS BIGINT) AS mittel_count,
           CAST(count(*) FILTER (WHERE vote = 'Schlecht') AS BIGINT) AS schlecht_count,
           count(*) AS total_votes
    FROM votes WHERE session_id IS NOT NULL GROUP BY school_id, session_id
)
SELECT s.school_id, s.session_id, s.phase, s.started_at,
       coalesce(nullif(c.class_name, ''), 'Unbekannte Klasse') AS class_name,
       coalesce(p.gut_count, 0) AS gut_count, coalesce(p.mittel_count, 0) AS mittel_count,
       coalesce(p.schlecht_count, 0) AS schlecht_count, coalesce(p.total_votes, 0) AS total_votes
FROM sessions s
LEFT JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
LEFT JOIN per_session p ON p.school_id = s.school_id AND p.session_id = s.session_id
WHERE s.ended_at IS NULL AND s.is_discarded = false
