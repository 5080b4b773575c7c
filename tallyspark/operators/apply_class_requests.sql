-- Classes after a batch of create and delete requests, both checked before the batch.
WITH creates AS (
    SELECT DISTINCT school_id, class_name, event_time,
           trim(class_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS name
    FROM class_requests WHERE action = 'create'
),
judged AS (
    SELECT r.*,
           row_number() OVER (PARTITION BY school_id, name ORDER BY event_time, class_name) AS rk,
           EXISTS (SELECT 1 FROM classes c WHERE c.school_id = r.school_id AND c.class_name = r.name) AS taken
    FROM creates r
),
accepted AS (SELECT * FROM judged WHERE name IS NOT NULL AND name <> '' AND NOT taken AND rk = 1),
base AS (
    SELECT school_id, max(class_id) AS b
    FROM (SELECT school_id, class_id FROM classes UNION ALL SELECT school_id, class_id FROM sessions)
    GROUP BY school_id
),
created AS (
    SELECT a.school_id,
           CAST(coalesce(base.b, 0) + row_number() OVER (PARTITION BY a.school_id ORDER BY a.event_time, a.name) AS BIGINT) AS class_id,
           a.name AS class_name, a.event_time AS created_at
    FROM accepted a LEFT JOIN base USING (school_id)
),
deletes AS (SELECT DISTINCT school_id, class_id FROM class_requests WHERE action = 'delete'),
removed AS (
    SELECT d.* FROM deletes d
    WHERE EXISTS (SELECT 1 FROM classes c WHERE c.school_id = d.school_id AND c.class_id = d.class_id)
      AND NOT EXISTS (SELECT 1 FROM sessions s WHERE s.school_id = d.school_id AND s.class_id = d.class_id AND s.ended_at IS NULL AND s.is_discarded = false)
)
SELECT * FROM classes c
WHERE NOT EXISTS (SELECT 1 FROM removed r WHERE r.school_id = c.school_id AND r.class_id = c.class_id)
UNION ALL
SELECT school_id, class_id, class_name, created_at FROM created
