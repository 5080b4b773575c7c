-- Per school: legacy shares next to new shares.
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
j AS (
    SELECT s.school_id,
           CAST(coalesce(old.g, 0) + coalesce(old.m, 0) + coalesce(old.b, 0) AS BIGINT) AS legacy_total,
           CAST(coalesce(new.gut_count, 0) + coalesce(new.mittel_count, 0) + coalesce(new.schlecht_count, 0) AS BIGINT) AS new_total,
           coalesce(old.g, 0) AS lg, coalesce(old.b, 0) AS lb,
           coalesce(new.gut_count, 0) AS ng, coalesce(new.schlecht_count, 0) AS nb
    FROM schools s LEFT JOIN new USING (school_id) LEFT JOIN old USING (school_id)
)
SELECT school_id, legacy_total, new_total,
       CAST(printf('%.1f', lg / nullif(legacy_total, 0) * 100) AS DOUBLE) AS legacy_pct_gut, CAST(printf('%.1f', lb / nullif(legacy_total, 0) * 100) AS DOUBLE) AS legacy_pct_schlecht,
       CAST(printf('%.1f', ng / nullif(new_total, 0) * 100) AS DOUBLE) AS new_pct_gut, CAST(printf('%.1f', nb / nullif(new_total, 0) * 100) AS DOUBLE) AS new_pct_schlecht
FROM j
