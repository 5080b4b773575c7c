-- Legacy counts per school.
WITH old AS (
    SELECT school_id, CAST(coalesce(sum(gut_count), 0) AS BIGINT) AS g,
           CAST(coalesce(sum(mittel_count), 0) AS BIGINT) AS m,
           CAST(coalesce(sum(schlecht_count), 0) AS BIGINT) AS b, count(*) AS n
    FROM session_logs WHERE school_id IS NOT NULL GROUP BY school_id
)
SELECT school_id, g AS gut_count, m AS mittel_count, b AS schlecht_count,
       CAST(g + m + b AS BIGINT) AS total_votes, n AS session_count,
       CAST(printf('%.1f', g / nullif((g + m + b), 0) * 100) AS DOUBLE) AS pct_gut
FROM old
