-- Classes with their position by name in code point order, ties by id.
SELECT school_id, class_id, class_name, created_at,
       CAST(row_number() OVER (PARTITION BY school_id ORDER BY class_name, class_id) AS INTEGER) AS position
FROM classes
