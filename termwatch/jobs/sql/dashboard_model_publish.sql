WITH parents(parent_table, child_table, key) AS (
    SELECT 'schools', 'students', school_id FROM clean_schools
    UNION ALL
    SELECT 'students', unnest(['engagement_events', 'assessments', 'student_features', 'student_segments']), student_id
    FROM clean_students
), children(parent_table, child_table, key, size) AS (
    SELECT 'schools', 'students', school_id, count(*) FROM clean_students GROUP BY school_id
    UNION ALL SELECT 'students', 'engagement_events', student_id, count(*) FROM clean_events GROUP BY student_id
    UNION ALL SELECT 'students', 'assessments', student_id, count(*) FROM clean_assessments GROUP BY student_id
    UNION ALL SELECT 'students', 'student_features', student_id, count(*) FROM student_features GROUP BY student_id
    UNION ALL SELECT 'students', 'student_segments', student_id, count(*) FROM student_segments GROUP BY student_id
    -- Rows of no size keep a relationship listed when both of its tables are empty.
    UNION ALL SELECT 'schools', 'students', NULL, 0
    UNION ALL
    SELECT 'students', unnest(['engagement_events', 'assessments', 'student_features', 'student_segments']), NULL, 0
)
SELECT
    coalesce(p.parent_table, c.parent_table) AS parent_table,
    coalesce(p.child_table, c.child_table) AS child_table,
    count(p.key) AS parent_rows,
    sum(size)::BIGINT AS child_rows,
    (sum(size) FILTER (p.key IS NULL))::BIGINT AS unmatched_children,
    count(*) FILTER (size IS NULL) AS childless_parents,
    coalesce(max(size) FILTER (p.key IS NOT NULL), 0) AS max_children
FROM parents p FULL JOIN children c ON c.child_table = p.child_table AND c.key = p.key
GROUP BY ALL
