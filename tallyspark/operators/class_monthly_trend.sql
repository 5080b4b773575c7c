-- Per class name and month: label counts and shares.
WITH facts AS (
    SELECT v.school_id, v.vote_id, v.vote, v.voted_at, v.session_id,
           s.phase, s.started_at AS session_start, c.class_id, c.class_name,
           CAST(v.voted_at AS DATE) AS date, CAST(hour(v.voted_at) AS INTEGER) AS hour
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND s.is_discarded = false
    JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
),
d AS (
    SELECT school_id, class_name, CAST(date_trunc('month', voted_at) AS DATE) AS month,
           CAST(count(*) FILTER (WHERE vote = 'Gut') AS BIGINT) AS gut_count,
           CAST(count(*) FILTER (WHERE vote = 'Mittel') AS BIGINT) AS mittel_count,
           CAST(count(*) FILTER (WHERE vote = 'Schlecht') AS BIGINT) AS schlecht_count
    FROM facts WHERE voted_at IS NOT NULL GROUP BY school_id, class_name, month
)
SELECT school_id, class_name, month, gut_count, mittel_count, schlecht_count,
       CAST(gut_count + mittel_count + schlecht_count AS BIGINT) AS total_votes,
       CAST(printf('%.1f', gut_count / nullif((gut_count + mittel_count + schlecht_count), 0) * 100) AS DOUBLE) AS pct_gut,
       CAST(printf('%.1f', schlecht_count / nullif((gut_count + mittel_count + schlecht_count), 0) * 100) AS DOUBLE) AS pct_schlecht
FROM d
