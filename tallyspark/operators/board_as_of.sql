-- Sessions open at 08:00 on each Monday, with their votes up to then.
WITH days AS (
    SELECT unnest(generate_series(min(CAST(started_at AS DATE)), max(CAST(started_at AS DATE)), INTERVAL 1 DAY)) AS day FROM sessions
), times AS (
    SELECT CAST(day AS TIMESTAMP) + INTERVAL 8 HOUR AS as_of FROM days WHERE isodow(day) = 1
), board AS (
    SELECT as_of, s.* FROM times JOIN sessions s
    ON NOT is_discarded AND started_at <= as_of AND (ended_at IS NULL OR ended_at > as_of)
)
SELECT b.as_of, b.school_id, b.session_id, b.phase, b.started_at,
       coalesce(nullif(any_value(c.class_name), ''), 'Unbekannte Klasse') AS class_name,
       count(v.vote_id) FILTER (WHERE v.vote = 'Gut') AS gut_count,
       count(v.vote_id) FILTER (WHERE v.vote = 'Mittel') AS mittel_count,
       count(v.vote_id) FILTER (WHERE v.vote = 'Schlecht') AS schlecht_count,
       count(v.vote_id) AS total_votes
FROM board b
LEFT JOIN classes c ON c.school_id = b.school_id AND c.class_id = b.class_id
LEFT JOIN votes v ON v.school_id = b.school_id AND v.session_id = b.session_id AND v.voted_at <= b.as_of
GROUP BY b.as_of, b.school_id, b.session_id, b.phase, b.started_at
