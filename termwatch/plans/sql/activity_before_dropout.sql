WITH observed AS (
    SELECT student_id, grade, dropout_date, unnest(range(28))::INT AS days_before
    FROM clean_students WHERE dropped_out
)
SELECT
    grade,
    days_before,
    count(DISTINCT o.student_id) AS learners,
    count(DISTINCT e.student_id) AS active_learners,
    count(event_id) AS sessions,
    active_learners / learners AS active_rate
FROM observed o LEFT JOIN clean_events e ON e.student_id = o.student_id AND event_date = dropout_date - days_before
WHERE dropout_date - days_before BETWEEN DATE '2025-08-01' AND DATE '2025-10-29'
GROUP BY grade, days_before
