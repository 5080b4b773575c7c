-- The first moment at which half of ten or more votes of a session were bad.
WITH counted AS (
    SELECT school_id, session_id, event_time, count(*) AS n, count(*) FILTER (WHERE vote = 'Schlecht') AS bad
    FROM poll_events WHERE kind = 'vote' AND vote IN ('Gut', 'Mittel', 'Schlecht') GROUP BY ALL
), tally AS (
    SELECT school_id, session_id, event_time,
           sum(n) OVER w AS votes_then, sum(bad) OVER w AS schlecht_then
    FROM counted WINDOW w AS (PARTITION BY school_id, session_id ORDER BY event_time)
), alerts AS (
    SELECT school_id, session_id, min(event_time) AS alert_at, min(votes_then) AS votes_then, arg_min(schlecht_then, event_time) AS schlecht_then
    FROM tally WHERE votes_then >= 10 AND 2 * schlecht_then >= votes_then GROUP BY ALL
), opened AS (
    SELECT school_id, session_id, arg_min(coalesce(class_id, -1), (event_time, class_id IS NULL, class_id)) FILTER (WHERE kind = 'open') AS class_id
    FROM poll_events GROUP BY ALL HAVING bool_or(kind = 'open') AND NOT bool_or(kind = 'discard')
)
SELECT a.school_id, a.session_id, nullif(o.class_id, -1) AS class_id,
       coalesce(nullif(c.class_name, ''), 'Unbekannte Klasse') AS class_name,
       a.alert_at, CAST(a.votes_then AS BIGINT) AS votes_then, CAST(a.schlecht_then AS BIGINT) AS schlecht_then
FROM alerts a JOIN opened o USING (school_id, session_id)
LEFT JOIN classes c ON c.school_id = o.school_id AND c.class_id = o.class_id
