-- Sessions whose class is NULL or gone, with state and vote rows.
SELECT s.school_id, s.session_id, s.class_id,
       CASE WHEN s.is_discarded THEN 'discarded' WHEN s.is_discarded IS NULL THEN 'unknown'
            WHEN s.ended_at IS NULL THEN 'open' ELSE 'closed' END AS state,
       (SELECT count(*) FROM votes v WHERE v.school_id = s.school_id AND v.session_id = s.session_id) AS vote_rows
FROM sessions s
WHERE NOT EXISTS (SELECT 1 FROM classes c WHERE c.school_id = s.school_id AND c.class_id = s.class_id)
