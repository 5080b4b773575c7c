-- Per school and phase: closed sessions with a sane length, median and p90 minutes.
WITH s AS (
    SELECT school_id, phase, CAST(floor(epoch(ended_at - started_at) / 60) AS BIGINT) AS minutes
    FROM sessions
    WHERE ended_at IS NOT NULL AND is_discarded = false AND started_at IS NOT NULL AND ended_at >= started_at
)
SELECT school_id, phase, count(*) AS sessions,
       CAST(quantile_cont(minutes, 0.5) AS DOUBLE) AS median_minutes,
       CAST(quantile_cont(minutes, 0.9) AS DOUBLE) AS p90_minutes,
       max(minutes) AS max_minutes
FROM s GROUP BY school_id, phase
