WITH checks(check_no, check_name, observed, low, high) AS (
    SELECT 1, 'student_count', count(*)::DOUBLE, 5000, 5000 FROM students
    UNION ALL SELECT 2, 'school_count', count(*), 100, 100 FROM schools
    UNION ALL SELECT 3, 'school_coverage', count(DISTINCT school_id), 100, 100 FROM students
    UNION ALL SELECT 4, 'min_school_size', min(size), 20, 'Infinity'::DOUBLE
        FROM (SELECT count(*) AS size FROM students WHERE school_id IS NOT NULL GROUP BY school_id)
    UNION ALL SELECT 5, 'event_students', count(*), 0, 0 FROM engagement_events ANTI JOIN students USING (student_id)
    UNION ALL SELECT 6, 'assessment_students', count(*), 0, 0 FROM assessments ANTI JOIN students USING (student_id)
    UNION ALL SELECT 7, 'minutes_range', count(*), 0, 0
        FROM engagement_events WHERE (isfinite(minutes_spent) AND minutes_spent BETWEEN 0 AND 180) IS NOT TRUE
    UNION ALL SELECT 8, 'score_range', count(*), 0, 0
        FROM assessments WHERE (isfinite(score) AND score BETWEEN 0 AND 100) IS NOT TRUE
    UNION ALL SELECT 9, 'dropout_rate', avg(dropped_out::INT), 0.12, 0.35 FROM students
)
SELECT check_no, check_name, observed, (observed BETWEEN low AND high) IS TRUE AS passed
FROM checks
