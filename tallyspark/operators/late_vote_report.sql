-- Per school and day: facts cast after their session ended.
WITH late AS (
    SELECT v.school_id, v.session_id, v.voted_at, s.ended_at
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id
    WHERE s.ended_at IS NOT NULL AND s.is_discarded = false AND v.voted_at > s.ended_at
      AND EXISTS (SELECT 1 FROM classes c WHERE c.school_id = s.school_id AND c.class_id = s.class_id)
)
SELECT school_id, CAST(voted_at AS DATE) AS date, count(*) AS late_votes,
       count(DISTINCT session_id) AS late_sessions,
       max(CAST(floor(epoch(voted_at - ended_at) / 60) AS BIGINT)) AS max_minutes_late
FROM late GROUP BY school_id, CAST(voted_at AS DATE)
