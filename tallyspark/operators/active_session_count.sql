-- Open sessions per school present in sessions.
SELECT school_id, CAST(count(*) FILTER (WHERE ended_at IS NULL AND is_discarded = false) AS BIGINT) AS open_sessions
FROM sessions GROUP BY school_id
