-- Legacy rows with date and the fixed legacy class label.
SELECT school_id, log_id, logged_at, phase, gut_count, mittel_count, schlecht_count,
       CAST(logged_at AS DATE) AS date, 'Alte Daten (vor Klassenstruktur)' AS class_name
FROM session_logs
