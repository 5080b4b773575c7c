-- Closed sessions of class names that have facts, with counts.
WITH facts AS (
    SELECT v.school_id, v.vote_id, v.vote, v.voted_at, v.session_id,
           s.phase, s.started_at AS session_start, c.class_id, c.class_name,
           CAST(v.voted_at AS DATE) AS date, CAST(hour(v.voted_at) AS INTEGER) AS hour
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND s.is_discarded = false
    JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
),
per_session AS (
    SELECT school_id, session_id, CAST(count(*) FILTER (WHERE vote = 'Gut') AS BIGINT) AS gut_count,
           CAST(count(*) FILTER (WHERE vote = 'Mittel') AS BIGINT) AS mittel_count,
           CAST(count(*) FILTER (WHERE vote = 'Schlecht') AS BIGINT) AS schlecht_count,
           count(*) AS total_votes
    FROM votes WHERE session_id IS NOT NULL GROUP BY school_id, session_id
),
names AS (SELECT DISTINCT school_id, class_name FROM facts WHERE class_name IS NOT NULL)
SELECT s.school_id, s.session_id, c.class_name, s.phase, s.started_at, s.ended_at,
       coalesce(p.gut_count, 0) AS gut_count, coalesce(p.mittel_count, 0) AS mittel_count,
       coalesce(p.schlecht_count, 0) AS schlecht_count, coalesce(p.total_votes, 0) AS total_votes
FROM sessions s
JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
JOIN names n ON n.school_id = c.school_id AND n.class_name = c.class_name
LEFT JOIN per_session p ON p.school_id = s.school_id AND p.session_id = s.session_id
WHERE s.ended_at IS NOT NULL AND s.is_discarded = false
