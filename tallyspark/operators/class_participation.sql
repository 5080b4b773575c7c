-- Per class name: closed sessions, their vote rows and votes per session.
WITH per_session AS (
    SELECT school_id, session_id, CAST(count(*) FILTER (WHERE vote = 'Gut') AS BIGINT) AS gut_count,
           CAST(count(*) FILTER (WHERE vote = 'Mittel') AS BIGINT) AS mittel_count,
           CAST(count(*) FILTER (WHERE vote = 'Schlecht') AS BIGINT) AS schlecht_count,
           count(*) AS total_votes
    FROM votes WHERE session_id IS NOT NULL GROUP BY school_id, session_id
),
closed AS (
    SELECT s.school_id, s.session_id, c.class_name
    FROM sessions s JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
    WHERE s.ended_at IS NOT NULL AND s.is_discarded = false
)
SELECT x.school_id, x.class_name, count(*) AS closed_sessions,
       CAST(coalesce(sum(p.total_votes), 0) AS BIGINT) AS vote_rows,
       CAST(coalesce(sum(p.total_votes), 0) AS DOUBLE) / count(*) AS avg_votes
FROM closed x LEFT JOIN per_session p USING (school_id, session_id)
GROUP BY x.school_id, x.class_name
