SELECT
    'schools_clean' AS table_name,
    count(*) AS rows_read,
    0::BIGINT AS rows_incomplete,
    count(*) - count(DISTINCT school_id) AS rows_repeated,
    (SELECT count(*) FROM clean_schools) AS rows_written,
    0::BIGINT AS orphan_rows
FROM schools
UNION ALL
SELECT 'students_clean', count(*), 0, count(*) - count(DISTINCT student_id), (SELECT count(*) FROM clean_students), 0
FROM students
UNION ALL
SELECT
    'events_clean',
    count(*),
    count(*) FILTER (NOT complete),
    count(*) FILTER (complete) - count(DISTINCT event_id) FILTER (complete),
    (SELECT count(*) FROM clean_events),
    (
        SELECT count(*) FROM clean_events
        WHERE student_id NOT IN (SELECT student_id FROM students) OR school_id NOT IN (SELECT school_id FROM schools)
    )
FROM (
    SELECT event_id, (event_id || student_id || school_id || event_date) IS NOT NULL AS complete FROM engagement_events
)
UNION ALL
SELECT
    'assessments_clean',
    count(*),
    count(*) FILTER ((student_id || assessment_name || if(isfinite(score), score, NULL)) IS NULL),
    0,
    (SELECT count(*) FROM clean_assessments),
    (SELECT count(*) FROM clean_assessments ANTI JOIN students USING (student_id))
FROM assessments
