-- School days whose bad share is at least 20 points above the school's, with 20 or more votes.
WITH facts AS (
    SELECT v.school_id, v.vote_id, v.vote, v.voted_at, v.session_id,
           s.phase, s.started_at AS session_start, c.class_id, c.class_name,
           CAST(v.voted_at AS DATE) AS date, CAST(hour(v.voted_at) AS INTEGER) AS hour
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND s.is_discarded = false
    JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
),
k AS (SELECT * FROM facts WHERE vote IN ('Gut', 'Mittel', 'Schlecht') AND voted_at IS NOT NULL),
school AS (SELECT school_id, count(*) FILTER (WHERE vote = 'Schlecht') * 100 / count(*) AS school_pct FROM k GROUP BY school_id),
day AS (
    SELECT school_id, date, count(*) AS day_votes,
           count(*) FILTER (WHERE vote = 'Schlecht') * 100 / count(*) AS day_pct
    FROM k GROUP BY school_id, date
)
SELECT day.school_id, date, day_votes, day_pct, school_pct
FROM day JOIN school USING (school_id)
WHERE day_votes >= 20 AND day_pct >= school_pct + 20
