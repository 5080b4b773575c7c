-- Per class name: counts, shares, closed sessions and latest vote.
WITH facts AS (
    SELECT v.school_id, v.vote_id, v.vote, v.voted_at, v.session_id,
           s.phase, s.started_at AS session_start, c.class_id, c.class_name,
           CAST(v.voted_at AS DATE) AS date, CAST(hour(v.voted_at) AS INTEGER) AS hour
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND s.is_discarded = false
    JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
),
by_name AS (
    SELECT school_id, class_name, CAST(count(*) FILTER (WHERE vote = 'Gut') AS BIGINT) AS gut_count,
           CAST(count(*) FILTER (WHERE vote = 'Mittel') AS BIGINT) AS mittel_count,
           CAST(count(*) FILTER (WHERE vote = 'Schlecht') AS BIGINT) AS schlecht_count, max(voted_at) AS last_voted_at
    FROM facts GROUP BY school_id, class_name
),
closed AS (
    SELECT c.school_id, c.class_name, count(*) AS n
    FROM sessions s JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
    WHERE s.ended_at IS NOT NULL AND s.is_discarded = false
    GROUP BY c.school_id, c.class_name
),
t AS (SELECT *, gut_count + mittel_count + schlecht_count AS total_votes FROM by_name)
SELECT t.school_id, t.class_name, gut_count, mittel_count, schlecht_count, CAST(total_votes AS BIGINT) AS total_votes,
       CAST(printf('%.1f', gut_count / nullif(total_votes, 0) * 100) AS DOUBLE) AS pct_gut, CAST(printf('%.1f', schlecht_count / nullif(total_votes, 0) * 100) AS DOUBLE) AS pct_schlecht,
       CAST(coalesce(closed.n, 0) AS BIGINT) AS closed_sessions, last_voted_at
FROM t LEFT JOIN closed USING (school_id, class_name)
