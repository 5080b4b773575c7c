-- Kept and quarantined rows of the four core tables.
SELECT 'classes' AS table_name,
       count(*) FILTER (WHERE school_id IS NOT NULL AND class_id IS NOT NULL AND class_name IS NOT NULL) AS kept_rows,
       count(*) FILTER (WHERE school_id IS NULL OR class_id IS NULL OR class_name IS NULL) AS quarantined_rows
FROM classes
UNION ALL
SELECT 'sessions',
       count(*) FILTER (WHERE school_id IS NOT NULL AND session_id IS NOT NULL AND phase IS NOT NULL),
       count(*) FILTER (WHERE school_id IS NULL OR session_id IS NULL OR phase IS NULL)
FROM sessions
UNION ALL
SELECT 'votes',
       count(*) FILTER (WHERE school_id IS NOT NULL AND vote_id IS NOT NULL AND vote IS NOT NULL),
       count(*) FILTER (WHERE school_id IS NULL OR vote_id IS NULL OR vote IS NULL)
FROM votes
UNION ALL
SELECT 'session_logs',
       count(*) FILTER (WHERE school_id IS NOT NULL AND log_id IS NOT NULL),
       count(*) FILTER (WHERE school_id IS NULL OR log_id IS NULL)
FROM session_logs
