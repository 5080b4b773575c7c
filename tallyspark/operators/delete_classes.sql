-- Classes after a batch of delete requests.
WITH deletes AS (SELECT DISTINCT school_id, class_id FROM class_requests WHERE action = 'delete'),
removed AS (
    SELECT d.* FROM deletes d
    WHERE EXISTS (SELECT 1 FROM classes c WHERE c.school_id = d.school_id AND c.class_id = d.class_id)
      AND NOT EXISTS (SELECT 1 FROM sessions s WHERE s.school_id = d.school_id AND s.class_id = d.class_id AND s.ended_at IS NULL AND s.is_discarded = false)
)
SELECT * FROM classes c
WHERE NOT EXISTS (SELECT 1 FROM removed r WHERE r.school_id = c.school_id AND r.class_id = c.class_id)
