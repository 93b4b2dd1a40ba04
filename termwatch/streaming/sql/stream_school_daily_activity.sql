SELECT
    school_id,
    event_date,
    region,
    count(DISTINCT student_id) AS active_students,
    count(DISTINCT event_id) AS sessions
FROM engagement_events LEFT JOIN clean_schools USING (school_id)
WHERE event_id IS NOT NULL AND student_id IS NOT NULL AND school_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
