-- Every class with the oldest open session carrying its name.
WITH open_named AS (
    SELECT s.school_id, s.session_id, s.phase, s.started_at,
           coalesce(nullif(c.class_name, ''), 'Unbekannte Klasse') AS name
    FROM sessions s LEFT JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
    WHERE s.ended_at IS NULL AND s.is_discarded = false
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY school_id, name
                                 ORDER BY started_at ASC NULLS FIRST, session_id) AS rn
    FROM open_named
),
winner AS (SELECT school_id, name, session_id, phase FROM ranked WHERE rn = 1),
wv AS (
    SELECT w.school_id, w.name, w.phase,
           (SELECT count(*) FROM votes v WHERE v.school_id = w.school_id AND v.session_id = w.session_id) AS total_votes
    FROM winner w
)
SELECT c.school_id, c.class_id, c.class_name, wv.name IS NOT NULL AS is_active, wv.phase,
       CAST(wv.total_votes AS BIGINT) AS total_votes
FROM classes c LEFT JOIN wv ON wv.school_id = c.school_id AND wv.name = c.class_name
