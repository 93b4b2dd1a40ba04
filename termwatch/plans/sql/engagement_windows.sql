SELECT
    student_id,
    s.school_id,
    count(DISTINCT event_date) FILTER (day_number BETWEEN 1 AND 30) AS early_active_days,
    count(DISTINCT event_date) FILTER (day_number BETWEEN 61 AND 90) AS recent_active_days,
    max(day_number) AS last_active_day,
    avg(if(isfinite(accuracy_rate), accuracy_rate, NULL)) AS avg_accuracy,
    coalesce(sum(if(isfinite(minutes_spent), minutes_spent, NULL)), 0) AS total_minutes
FROM clean_students s LEFT JOIN engagement_events USING (student_id)
GROUP BY ALL
