-- Legacy sheet rows that break a rule, with one flag per rule.
WITH t AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                THEN try_strptime(replace(timestamp, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
           END AS parsed
    FROM legacy_import
),
f AS (
    SELECT school_id, phase, gut_count, mittel_count, schlecht_count, timestamp,
           parsed IS NULL AS bad_time,
           phase IS NULL OR phase NOT IN ('Ankunft in der Schule', 'Nach Hause gehen') AS bad_phase,
           gut_count IS NULL OR mittel_count IS NULL OR schlecht_count IS NULL AS null_count,
           coalesce(gut_count < 0, false) OR coalesce(mittel_count < 0, false) OR coalesce(schlecht_count < 0, false) AS negative_count
    FROM t
)
SELECT * FROM f WHERE bad_time OR bad_phase OR null_count OR negative_count
