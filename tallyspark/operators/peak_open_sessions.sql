-- The most sessions open at one moment of each day on which one starts. The number only rises when one starts.
WITH s AS (
    SELECT school_id, started_at, ended_at FROM sessions
    WHERE NOT is_discarded AND started_at IS NOT NULL AND (ended_at IS NULL OR ended_at > started_at)
), moments AS (
    SELECT DISTINCT school_id, started_at AS moment FROM s
    UNION SELECT DISTINCT school_id, CAST(CAST(started_at AS DATE) AS TIMESTAMP) FROM s
), levels AS (
    SELECT m.school_id, CAST(m.moment AS DATE) AS date, m.moment, count(s.started_at) AS open, count(s.ended_at) AS open_ended
    FROM moments m LEFT JOIN s ON s.school_id = m.school_id AND s.started_at <= m.moment AND (s.ended_at IS NULL OR s.ended_at > m.moment)
    GROUP BY ALL
)
SELECT school_id, date, max(open) AS peak_open, arg_min(moment, (-open, moment)) AS peak_at, max(open_ended) AS peak_ended
FROM levels GROUP BY school_id, date
