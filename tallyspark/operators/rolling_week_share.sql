-- Per school and day with facts: shares over the seven calendar days ending that day.
WITH facts AS (
    SELECT v.school_id, v.vote_id, v.vote, v.voted_at, v.session_id,
           s.phase, s.started_at AS session_start, c.class_id, c.class_name,
           CAST(v.voted_at AS DATE) AS date, CAST(hour(v.voted_at) AS INTEGER) AS hour
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND s.is_discarded = false
    JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
),
d AS (SELECT school_id, date, CAST(count(*) FILTER (WHERE vote = 'Gut') AS BIGINT) AS gut_count,
           CAST(count(*) FILTER (WHERE vote = 'Mittel') AS BIGINT) AS mittel_count,
           CAST(count(*) FILTER (WHERE vote = 'Schlecht') AS BIGINT) AS schlecht_count FROM facts WHERE voted_at IS NOT NULL GROUP BY school_id, date),
w AS (
    SELECT a.school_id, a.date,
           sum(b.gut_count) AS g, sum(b.mittel_count) AS m, sum(b.schlecht_count) AS s
    FROM d a JOIN d b ON b.school_id = a.school_id AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
    GROUP BY a.school_id, a.date
)
SELECT school_id, date, CAST(g + m + s AS BIGINT) AS window_votes,
       CAST(printf('%.1f', g / nullif((g + m + s), 0) * 100) AS DOUBLE) AS pct_gut, CAST(printf('%.1f', s / nullif((g + m + s), 0) * 100) AS DOUBLE) AS pct_schlecht
FROM w
