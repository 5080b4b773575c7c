-- Headline KPIs per school from facts plus legacy rows.
WITH facts AS (
    SELECT v.school_id, v.vote_id, v.vote, v.voted_at, v.session_id,
           s.phase, s.started_at AS session_start, c.class_id, c.class_name,
           CAST(v.voted_at AS DATE) AS date, CAST(hour(v.voted_at) AS INTEGER) AS hour
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND s.is_discarded = false
    JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
),
new AS (
    SELECT school_id, CAST(count(*) FILTER (WHERE vote = 'Gut') AS BIGINT) AS gut_count,
           CAST(count(*) FILTER (WHERE vote = 'Mittel') AS BIGINT) AS mittel_count,
           CAST(count(*) FILTER (WHERE vote = 'Schlecht') AS BIGINT) AS schlecht_count
    FROM facts GROUP BY school_id
),
old AS (
    SELECT school_id, CAST(coalesce(sum(gut_count), 0) AS BIGINT) AS g,
           CAST(coalesce(sum(mittel_count), 0) AS BIGINT) AS m,
           CAST(coalesce(sum(schlecht_count), 0) AS BIGINT) AS b, count(*) AS n
    FROM session_logs WHERE school_id IS NOT NULL GROUP BY school_id
),
schools AS (SELECT school_id FROM new UNION SELECT school_id FROM old),
counts AS (
    SELECT s.school_id,
           CAST(coalesce(new.gut_count, 0) + coalesce(old.g, 0) AS BIGINT) AS gut_count,
           CAST(coalesce(new.mittel_count, 0) + coalesce(old.m, 0) AS BIGINT) AS mittel_count,
           CAST(coalesce(new.schlecht_count, 0) + coalesce(old.b, 0) AS BIGINT) AS schlecht_count,
           coalesce(old.n, 0) AS legacy_rows
    FROM schools s LEFT JOIN new USING (school_id) LEFT JOIN old USING (school_id)
),
totals AS (SELECT *, gut_count + mittel_count + schlecht_count AS total_votes FROM counts),
closed AS (
    SELECT school_id, count(*) AS n FROM sessions
    WHERE ended_at IS NOT NULL AND is_discarded = false GROUP BY school_id
)
SELECT t.school_id, gut_count, mittel_count, schlecht_count, total_votes,
       coalesce(CAST(printf('%.1f', gut_count / nullif(total_votes, 0) * 100) AS DOUBLE), 0.0) AS pct_gut,
       coalesce(CAST(printf('%.1f', schlecht_count / nullif(total_votes, 0) * 100) AS DOUBLE), 0.0) AS pct_schlecht,
       CAST(coalesce(closed.n, 0) + legacy_rows AS BIGINT) AS session_count
FROM totals t LEFT JOIN closed USING (school_id)
