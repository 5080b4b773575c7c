-- Sessions after a batch of open, close and discard requests.
WITH opens AS (
    SELECT r.school_id, r.class_id, r.phase, r.event_time FROM session_requests r
    WHERE r.action = 'open'
      AND EXISTS (SELECT 1 FROM classes c WHERE c.school_id = r.school_id AND c.class_id = r.class_id)
      AND r.phase IN ('Ankunft in der Schule', 'Nach Hause gehen')
      AND NOT EXISTS (SELECT 1 FROM sessions s WHERE s.school_id = r.school_id AND s.class_id = r.class_id AND s.ended_at IS NULL AND s.is_discarded = false)
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY school_id, class_id ORDER BY event_time, phase) AS rk FROM opens
),
base AS (SELECT school_id, max(session_id) AS b FROM sessions GROUP BY school_id),
opened AS (
    SELECT f.school_id,
           CAST(coalesce(base.b, 0) + row_number() OVER (PARTITION BY f.school_id ORDER BY f.event_time, f.class_id, f.phase) AS BIGINT) AS session_id,
           f.class_id, f.phase, f.event_time AS started_at, CAST(NULL AS TIMESTAMP) AS ended_at, false AS is_discarded
    FROM firsts f LEFT JOIN base USING (school_id) WHERE f.rk = 1
),
all_ AS (
    SELECT school_id, session_id, class_id, phase, started_at, ended_at, is_discarded, false AS fresh FROM sessions
    UNION ALL SELECT *, true FROM opened
),
ends AS (
    SELECT a.school_id, a.session_id, max(r.event_time) AS t, bool_or(r.action = 'discard') AS d
    FROM session_requests r JOIN all_ a USING (school_id, session_id)
    WHERE r.action IN ('close', 'discard') AND (NOT a.fresh OR r.event_time > a.started_at)
    GROUP BY a.school_id, a.session_id
)
SELECT a.school_id, a.session_id, a.class_id, a.phase, a.started_at,
       coalesce(e.t, a.ended_at) AS ended_at,
       CASE WHEN e.d THEN true ELSE a.is_discarded END AS is_discarded
FROM all_ a LEFT JOIN ends e USING (school_id, session_id)
