SELECT 'students' AS metric, count(*)::DOUBLE AS value FROM students
UNION ALL SELECT 'schools', count(*) FROM schools
UNION ALL SELECT 'engagement_events', count(*) FROM engagement_events
UNION ALL SELECT 'assessments', count(*) FROM assessments
UNION ALL SELECT 'dropout_rate', round(10000 * count(*) FILTER (dropped_out) / nullif(count(dropped_out), 0)) / 10000
FROM students
