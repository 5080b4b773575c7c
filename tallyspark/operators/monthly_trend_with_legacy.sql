-- Per school and month: counts from facts and legacy rows together.
WITH facts AS (
    SELECT v.school_id, v.vote_id, v.vote, v.voted_at, v.session_id,
           s.phase, s.started_at AS session_start, c.class_id, c.class_name,
           CAST(v.voted_at AS DATE) AS date, CAST(hour(v.voted_at) AS INTEGER) AS hour
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND s.is_discarded = false
    JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
),
rows_ AS (
    SELECT school_id, CAST(date_trunc('month', voted_at) AS DATE) AS month,
           CASE WHEN vote = 'Gut' THEN 1 ELSE 0 END AS g, CASE WHEN vote = 'Mittel' THEN 1 ELSE 0 END AS m,
           CASE WHEN vote = 'Schlecht' THEN 1 ELSE 0 END AS b, 0 AS l
    FROM facts WHERE voted_at IS NOT NULL
    UNION ALL
    SELECT school_id, CAST(date_trunc('month', logged_at) AS DATE), coalesce(gut_count, 0), coalesce(mittel_count, 0),
           coalesce(schlecht_count, 0), 1
    FROM session_logs WHERE school_id IS NOT NULL AND logged_at IS NOT NULL
),
d AS (
    SELECT school_id, month, CAST(sum(g) AS BIGINT) AS gut_count, CAST(sum(m) AS BIGINT) AS mittel_count,
           CAST(sum(b) AS BIGINT) AS schlecht_count, CAST(sum(l) AS BIGINT) AS legacy_rows
    FROM rows_ GROUP BY school_id, month
)
SELECT school_id, month, gut_count, mittel_count, schlecht_count, legacy_rows,
       CAST(gut_count + mittel_count + schlecht_count AS BIGINT) AS total_votes,
       CAST(printf('%.1f', gut_count / nullif((gut_count + mittel_count + schlecht_count), 0) * 100) AS DOUBLE) AS pct_gut
FROM d
