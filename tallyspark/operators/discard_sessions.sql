-- Sessions after a batch of discard requests, with the votes left per session.
WITH ends AS (
    SELECT school_id, session_id, max(event_time) AS t, bool_or(action = 'discard') AS d
    FROM session_requests WHERE action IN ('discard') AND session_id IS NOT NULL
    GROUP BY school_id, session_id
),
known AS (SELECT e.* FROM ends e JOIN sessions s USING (school_id, session_id)),
next_votes AS (
    SELECT v.* FROM votes v
    WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.school_id = v.school_id AND k.session_id = v.session_id)
),
left_ AS (SELECT school_id, session_id, count(*) AS n FROM next_votes GROUP BY school_id, session_id)
SELECT s.school_id, s.session_id, s.class_id, s.phase, s.started_at,
       coalesce(e.t, s.ended_at) AS ended_at,
       CASE WHEN e.t IS NOT NULL THEN true ELSE s.is_discarded END AS is_discarded,
       coalesce(l.n, 0) AS remaining_votes
FROM sessions s
LEFT JOIN ends e USING (school_id, session_id)
LEFT JOIN left_ l USING (school_id, session_id)
