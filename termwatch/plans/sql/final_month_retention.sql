WITH learners AS (
    SELECT region, s.grade, s.school_id, final_month_retention_days >= 4 AS retained
    FROM clean_students s JOIN student_retention_windows USING (student_id) LEFT JOIN clean_schools USING (school_id)
), levels AS (
    SELECT 'program' AS level, retained FROM learners
    UNION ALL BY NAME SELECT 'region' AS level, region, retained FROM learners
    UNION ALL BY NAME SELECT 'grade' AS level, grade, retained FROM learners
    UNION ALL BY NAME SELECT 'school' AS level, school_id, retained FROM learners
)
SELECT
    level, region, grade, school_id,
    count(*) AS students,
    count(*) FILTER (retained) AS retained_students,
    round(1000 * retained_students / count(*)) / 1000 AS final_month_retention_rate
FROM levels
GROUP BY level, region, grade, school_id
