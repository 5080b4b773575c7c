-- The live board after the whole event stream.
WITH s AS (
    SELECT school_id, session_id,
           arg_min(class_id, (event_time, class_id, phase)) FILTER (WHERE kind = 'open') AS class_id,
           arg_min(phase, (event_time, class_id, phase)) FILTER (WHERE kind = 'open') AS phase,
           min(event_time) FILTER (WHERE kind = 'open') AS started_at,
           bool_or(kind IN ('close', 'discard')) AS ended,
           count(*) FILTER (WHERE kind = 'vote' AND vote = 'Gut') AS gut_count,
           count(*) FILTER (WHERE kind = 'vote' AND vote = 'Mittel') AS mittel_count,
           count(*) FILTER (WHERE kind = 'vote' AND vote = 'Schlecht') AS schlecht_count,
           count(*) FILTER (WHERE kind = 'vote') AS total_votes
    FROM poll_events GROUP BY school_id, session_id
)
SELECT s.school_id, s.session_id, s.class_id, s.phase, s.started_at,
       strftime(s.started_at, '%Y-%m-%d %H:%M') AS since,
       coalesce(nullif(c.class_name, ''), 'Unbekannte Klasse') AS class_name,
       s.gut_count, s.mittel_count, s.schlecht_count, s.total_votes
FROM s LEFT JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
WHERE s.started_at IS NOT NULL AND NOT s.ended
