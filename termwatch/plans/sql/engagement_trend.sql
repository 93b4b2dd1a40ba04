WITH days AS (
    SELECT
        event_date,
        count(DISTINCT student_id) AS active_students,
        count(event_id) AS sessions,
        active_students / (SELECT nullif(count(DISTINCT student_id), 0) FROM students) AS active_rate
    FROM engagement_events
    WHERE event_date IS NOT NULL
    GROUP BY event_date
)
SELECT *, avg(active_rate) OVER (ORDER BY event_date ROWS 6 PRECEDING) AS rolling_active_rate
FROM days
