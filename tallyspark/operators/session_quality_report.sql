-- Per school: session rows with special states or values.
SELECT school_id, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM classes c WHERE c.school_id = s.school_id AND c.class_id = s.class_id)) AS no_class,
       count(*) FILTER (WHERE phase IS NULL OR phase NOT IN ('Ankunft in der Schule', 'Nach Hause gehen')) AS odd_phase,
       count(*) FILTER (WHERE started_at IS NULL) AS no_start,
       count(*) FILTER (WHERE ended_at < started_at) AS end_before_start,
       count(*) FILTER (WHERE is_discarded IS NULL) AS unknown_state,
       count(*) FILTER (WHERE ended_at IS NULL AND is_discarded = false) AS open_count
FROM sessions s GROUP BY school_id
