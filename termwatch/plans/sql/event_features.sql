SELECT
    student_id,
    count(DISTINCT event_date) AS active_days,
    count(*) AS total_sessions,
    sum(minutes_spent) AS total_minutes,
    avg(minutes_spent) AS avg_minutes_per_session,
    sum(content_items_completed)::BIGINT AS total_content_completed,
    avg(accuracy_rate) AS avg_accuracy,
    max(day_number) AS last_active_day,
    count(*) FILTER (day_number BETWEEN 61 AND 90) AS recent_sessions,
    count(*) FILTER (day_number BETWEEN 1 AND 30) AS early_sessions,
    recent_sessions - early_sessions AS engagement_momentum
FROM clean_events
GROUP BY student_id
