-- Fact counts by every combination of day, phase and class.
WITH facts AS (
    SELECT v.school_id, CAST(v.voted_at AS DATE) AS date, s.phase, c.class_name, v.vote
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND NOT s.is_discarded
    JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
)
SELECT school_id, grouping(date) = 0 AS by_date, grouping(phase) = 0 AS by_phase, grouping(class_name) = 0 AS by_class,
       date, phase, class_name,
       count(*) FILTER (WHERE vote = 'Gut') AS gut_count,
       count(*) FILTER (WHERE vote = 'Mittel') AS mittel_count,
       count(*) FILTER (WHERE vote = 'Schlecht') AS schlecht_count,
       count(*) FILTER (WHERE vote NOT IN ('Gut', 'Mittel', 'Schlecht')) AS other_count,
       count(*) FILTER (WHERE vote IN ('Gut', 'Mittel', 'Schlecht')) AS total_votes
FROM facts
GROUP BY school_id, CUBE (date, phase, class_name)
HAVING grouping(date) = 1 OR date IS NOT NULL
