-- Open sessions started more than 12 hours before the latest recorded session start.
WITH as_of AS (SELECT max(started_at) AS t FROM sessions)
SELECT s.school_id, s.session_id, s.class_id, c.class_name, s.started_at,
       CAST(floor(epoch(as_of.t - s.started_at) / 3600) AS BIGINT) AS age_hours
FROM sessions s CROSS JOIN as_of
LEFT JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
WHERE s.ended_at IS NULL AND s.is_discarded = false AND s.started_at IS NOT NULL
  AND s.started_at < as_of.t - INTERVAL 12 HOUR
