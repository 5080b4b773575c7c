-- Per class name: label counts, their sum and the latest vote time.
WITH facts AS (
    SELECT v.school_id, v.vote_id, v.vote, v.voted_at, v.session_id,
           s.phase, s.started_at AS session_start, c.class_id, c.class_name,
           CAST(v.voted_at AS DATE) AS date, CAST(hour(v.voted_at) AS INTEGER) AS hour
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND s.is_discarded = false
    JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
)
SELECT school_id, class_name, CAST(count(*) FILTER (WHERE vote = 'Gut') AS BIGINT) AS gut_count,
           CAST(count(*) FILTER (WHERE vote = 'Mittel') AS BIGINT) AS mittel_count,
           CAST(count(*) FILTER (WHERE vote = 'Schlecht') AS BIGINT) AS schlecht_count,
       CAST(count(*) FILTER (WHERE vote IN ('Gut', 'Mittel', 'Schlecht')) AS BIGINT) AS total_votes,
       max(voted_at) AS last_voted_at
FROM facts WHERE class_name IS NOT NULL AND phase IS NOT NULL GROUP BY school_id, class_name
