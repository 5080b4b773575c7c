-- Label counts for the sessions named by close and discard requests.
WITH requested AS (
    SELECT DISTINCT school_id, session_id FROM session_requests WHERE session_id IS NOT NULL
),
counts AS (
    SELECT school_id, session_id, CAST(count(*) FILTER (WHERE vote = 'Gut') AS BIGINT) AS gut_count,
           CAST(count(*) FILTER (WHERE vote = 'Mittel') AS BIGINT) AS mittel_count,
           CAST(count(*) FILTER (WHERE vote = 'Schlecht') AS BIGINT) AS schlecht_count
    FROM votes GROUP BY school_id, session_id
)
SELECT r.school_id, r.session_id,
       coalesce(c.gut_count, 0) AS gut_count, coalesce(c.mittel_count, 0) AS mittel_count,
       coalesce(c.schlecht_count, 0) AS schlecht_count,
       CAST(coalesce(c.gut_count, 0) + coalesce(c.mittel_count, 0) + coalesce(c.schlecht_count, 0) AS BIGINT) AS total_votes
FROM requested r LEFT JOIN counts c USING (school_id, session_id)
