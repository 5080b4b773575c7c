-- Running label counts per session, any session state.
SELECT school_id, session_id, CAST(count(*) FILTER (WHERE vote = 'Gut') AS BIGINT) AS gut_count,
           CAST(count(*) FILTER (WHERE vote = 'Mittel') AS BIGINT) AS mittel_count,
           CAST(count(*) FILTER (WHERE vote = 'Schlecht') AS BIGINT) AS schlecht_count,
       CAST(count(*) FILTER (WHERE vote IN ('Gut', 'Mittel', 'Schlecht')) AS BIGINT) AS total_votes
FROM votes WHERE session_id IS NOT NULL GROUP BY school_id, session_id
