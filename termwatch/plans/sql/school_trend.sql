WITH roster AS (
    SELECT student_id, school_id, count(*) OVER (PARTITION BY school_id) AS size
    FROM clean_students WHERE school_id IS NOT NULL
), days AS (
    SELECT
        roster.school_id,
        event_date,
        count(DISTINCT student_id) AS active_students,
        count(event_id) AS sessions,
        active_students / any_value(size) AS active_rate
    FROM roster JOIN engagement_events USING (student_id)
    WHERE event_date IS NOT NULL
    GROUP BY roster.school_id, event_date
)
SELECT *, avg(active_rate) OVER (PARTITION BY school_id ORDER BY event_date ROWS 6 PRECEDING) AS rolling_active_rate
FROM days
