WITH days AS (
    SELECT DISTINCT student_id, event_date
    FROM engagement_events SEMI JOIN students USING (student_id)
    WHERE event_date BETWEEN DATE '2025-08-01' AND DATE '2025-10-29'
)
SELECT
    student_id,
    event_date AS last_active_date,
    lead(event_date) OVER (PARTITION BY student_id ORDER BY event_date) AS returned_on,
    (coalesce(returned_on, DATE '2025-10-30') - event_date - 1)::INT AS inactive_days
FROM days
QUALIFY inactive_days >= 14
