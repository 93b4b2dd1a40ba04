SELECT 'schools_clean' AS table_name, count(*) AS row_count, coalesce(sum(implementation_quality), 0) AS control_total
FROM clean_schools
UNION ALL SELECT 'students_clean', count(*), coalesce(sum(baseline_engagement_score), 0) FROM clean_students
UNION ALL SELECT 'events_clean', count(*), coalesce(sum(minutes_spent), 0) FROM clean_events
UNION ALL SELECT 'assessments_clean', count(*), coalesce(sum(score), 0) FROM clean_assessments
UNION ALL SELECT 'student_features', count(*), coalesce(sum(risk_score), 0) FROM student_features
UNION ALL SELECT 'student_segments', count(*), coalesce(sum(segment_order), 0) FROM student_segments
UNION ALL SELECT 'segment_summary', count(*), coalesce(sum(students), 0) FROM segment_summary
UNION ALL SELECT 'school_engagement_rankings', count(*), coalesce(sum(engagement_index), 0)
FROM school_engagement_rankings
