SELECT 'event_student' AS relation, student_id AS missing_key, count(*) AS orphan_rows
FROM clean_events ANTI JOIN students USING (student_id) GROUP BY student_id
UNION ALL
SELECT 'event_school', school_id, count(*)
FROM clean_events ANTI JOIN schools USING (school_id) GROUP BY school_id
UNION ALL
SELECT 'assessment_student', student_id, count(*)
FROM clean_assessments ANTI JOIN students USING (student_id) GROUP BY student_id
