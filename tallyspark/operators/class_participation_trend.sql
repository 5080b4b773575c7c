-- Per class name and school year (from 1 August): closed sessions, vote rows, votes per session.
WITH per_session AS (
    SELECT school_id, session_id, count(*) AS total_votes FROM votes
    WHERE session_id IS NOT NULL GROUP BY school_id, session_id
),
closed AS (
    SELECT s.school_id, s.session_id, c.class_name,
           make_date(CAST(year(s.started_at) - CASE WHEN month(s.started_at) < 8 THEN 1 ELSE 0 END AS BIGINT), 8, 1) AS school_year
    FROM sessions s JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
    WHERE s.ended_at IS NOT NULL AND s.is_discarded = false AND s.started_at IS NOT NULL
)
SELECT x.school_id, x.class_name, x.school_year, count(*) AS closed_sessions,
       CAST(coalesce(sum(p.total_votes), 0) AS BIGINT) AS vote_rows,
       CAST(coalesce(sum(p.total_votes), 0) AS DOUBLE) / count(*) AS avg_votes
FROM closed x LEFT JOIN per_session p USING (school_id, session_id)
GROUP BY x.school_id, x.class_name, x.school_year
