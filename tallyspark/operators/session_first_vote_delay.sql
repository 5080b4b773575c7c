-- Per school and phase: whole seconds from opening a session to its first vote.
WITH first AS (
    SELECT school_id, session_id, min(voted_at) AS first_vote FROM votes
    WHERE session_id IS NOT NULL AND voted_at IS NOT NULL GROUP BY school_id, session_id
),
d AS (
    SELECT s.school_id, s.phase, f.first_vote < s.started_at AS early,
           CAST(trunc(epoch(f.first_vote - s.started_at)) AS BIGINT) AS delay
    FROM sessions s JOIN first f USING (school_id, session_id)
    WHERE s.is_discarded = false AND s.started_at IS NOT NULL
)
SELECT school_id, phase,
       count(*) FILTER (WHERE NOT early) AS sessions,
       count(*) FILTER (WHERE early) AS before_start,
       CAST(quantile_cont(delay, 0.5) FILTER (WHERE NOT early) AS DOUBLE) AS median_seconds,
       CAST(quantile_cont(delay, 0.9) FILTER (WHERE NOT early) AS DOUBLE) AS p90_seconds
FROM d GROUP BY school_id, phase
