-- For each class the split of its days into two levels of bad votes with the highest score.
WITH days AS (
    SELECT v.school_id, c.class_name, CAST(v.voted_at AS DATE) AS date,
           100.0::DOUBLE * count(*) FILTER (WHERE v.vote = 'Schlecht') / count(*) AS value
    FROM votes v
    JOIN sessions s ON s.school_id = v.school_id AND s.session_id = v.session_id AND NOT s.is_discarded
    JOIN classes c ON c.school_id = s.school_id AND c.class_id = s.class_id
    WHERE v.vote IN ('Gut', 'Mittel', 'Schlecht') AND v.voted_at IS NOT NULL
    GROUP BY ALL
), splits AS (
    SELECT a.school_id, a.class_name, a.date AS shift_date,
           count(*) FILTER (WHERE b.date < a.date) AS days_before, count(*) FILTER (WHERE b.date >= a.date) AS days_after,
           avg(b.value) FILTER (WHERE b.date < a.date) AS pct_before, avg(b.value) FILTER (WHERE b.date >= a.date) AS pct_after,
           stddev_pop(b.value) AS spread, min(b.value) AS lowest, max(b.value) AS highest
    FROM days a JOIN days b ON a.school_id = b.school_id AND a.class_name = b.class_name
    GROUP BY a.school_id, a.class_name, a.date
), scored AS (
    SELECT *, abs(pct_after - pct_before) * sqrt(days_before * days_after / (days_before + days_after)::DOUBLE) / spread AS score
    FROM splits WHERE days_before >= 10 AND days_after >= 10 AND highest > lowest
), best AS (
    SELECT *, max(score) OVER (PARTITION BY school_id, class_name) AS top FROM scored
)
SELECT school_id, class_name, shift_date, days_before, days_after, pct_before, pct_after, score, score >= 4 AS is_shift
FROM best WHERE score >= top - 1e-9
QUALIFY row_number() OVER (PARTITION BY school_id, class_name ORDER BY shift_date) = 1
