-- Session rows made from the lifecycle events.
SELECT school_id, session_id,
       arg_min(class_id, (event_time, class_id, phase)) FILTER (WHERE kind = 'open') AS class_id,
       arg_min(phase, (event_time, class_id, phase)) FILTER (WHERE kind = 'open') AS phase,
       min(event_time) FILTER (WHERE kind = 'open') AS started_at,
       max(event_time) FILTER (WHERE kind IN ('close', 'discard')) AS ended_at,
       bool_or(kind = 'discard') AS is_discarded
FROM poll_events
GROUP BY school_id, session_id
HAVING count(*) FILTER (WHERE kind = 'open') > 0
