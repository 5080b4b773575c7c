-- Per school: vote rows that reports leave out or treat specially.
WITH j AS (
    SELECT v.*, s.session_id IS NOT NULL AS found, s.is_discarded, s.ended_at,
           EXISTS (SELECT 1 FROM classes c WHERE c.school_id = s.school_id AND c.class_id = s.class_id) AS class_found
    FROM votes v LEFT JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id
)
SELECT school_id, count(*) AS total_rows,
       count(*) FILTER (WHERE vote IS NULL OR vote NOT IN ('Gut', 'Mittel', 'Schlecht')) AS odd_label,
       count(*) FILTER (WHERE NOT found) AS no_session,
       count(*) FILTER (WHERE found AND NOT class_found) AS deleted_class,
       count(*) FILTER (WHERE found AND is_discarded = true) AS discarded,
       count(*) FILTER (WHERE found AND is_discarded IS NULL) AS unknown_state,
       count(*) FILTER (WHERE ended_at IS NOT NULL AND voted_at > ended_at) AS after_end,
       count(*) FILTER (WHERE voted_at IS NULL) AS no_time
FROM j GROUP BY school_id
