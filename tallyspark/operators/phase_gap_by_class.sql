-- Per class name: bad share on arrival and going home, and their difference.
WITH facts AS (
    SELECT v.school_id, v.vote_id, v.vote, v.voted_at, v.session_id,
           s.phase, s.started_at AS session_start, c.class_id, c.class_name,
           CAST(v.voted_at AS DATE) AS date, CAST(hour(v.voted_at) AS INTEGER) AS hour
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND s.is_discarded = false
    JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
),
d AS (
    SELECT school_id, class_name,
           count(*) FILTER (WHERE phase = 'Ankunft in der Schule' AND vote IN ('Gut', 'Mittel', 'Schlecht')) AS arrival_votes,
           count(*) FILTER (WHERE phase = 'Nach Hause gehen' AND vote IN ('Gut', 'Mittel', 'Schlecht')) AS home_votes,
           count(*) FILTER (WHERE phase = 'Ankunft in der Schule' AND vote = 'Schlecht') AS arrival_bad,
           count(*) FILTER (WHERE phase = 'Nach Hause gehen' AND vote = 'Schlecht') AS home_bad
    FROM facts WHERE phase IN ('Ankunft in der Schule', 'Nach Hause gehen')
    GROUP BY school_id, class_name
),
p AS (
    SELECT school_id, class_name, arrival_votes, home_votes,
           CAST(printf('%.1f', arrival_bad / nullif(arrival_votes, 0) * 100) AS DOUBLE) AS arrival_pct_schlecht,
           CAST(printf('%.1f', home_bad / nullif(home_votes, 0) * 100) AS DOUBLE) AS home_pct_schlecht
    FROM d
)
SELECT *, round(home_pct_schlecht - arrival_pct_schlecht, 1) AS gap FROM p
