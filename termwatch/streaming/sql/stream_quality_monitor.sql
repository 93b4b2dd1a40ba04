SELECT
    received_at::DATE AS received_date,
    count(*) AS delivered_rows,
    count(*) FILTER (event_id IS NULL OR student_id IS NULL OR school_id IS NULL OR event_date IS NULL)
        AS incomplete_rows,
    count(student_id) FILTER (student_id NOT IN (SELECT student_id FROM students)) AS unknown_student_rows,
    count(school_id) FILTER (school_id NOT IN (SELECT school_id FROM schools)) AS unknown_school_rows,
    count(*) FILTER ((isfinite(minutes_spent) AND minutes_spent BETWEEN 0 AND 180) IS NOT TRUE) AS bad_minutes_rows,
    count(*) FILTER (received_at::DATE - event_date > 1) AS late_rows
FROM engagement_events
GROUP BY received_date
