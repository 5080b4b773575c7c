-- When each session of the event stream ended; after twelve hours without a close or discard it has expired.
WITH spans AS (
    SELECT school_id, session_id, min(event_time) FILTER (WHERE kind = 'open') AS started_at,
           max(event_time) FILTER (WHERE kind IN ('close', 'discard')) AS stopped_at, bool_or(kind = 'discard') AS discarded
    FROM poll_events GROUP BY ALL
), judged AS (
    SELECT *, stopped_at IS NULL AND started_at + INTERVAL 12 HOUR <= (SELECT max(event_time) FROM poll_events) AS expired FROM spans
)
SELECT school_id, session_id, started_at,
       CASE WHEN expired THEN started_at + INTERVAL 12 HOUR ELSE stopped_at END AS ended_at,
       CASE WHEN discarded THEN 'discarded' WHEN stopped_at IS NOT NULL THEN 'closed' WHEN expired THEN 'expired' ELSE 'open' END AS state
FROM judged WHERE started_at IS NOT NULL
