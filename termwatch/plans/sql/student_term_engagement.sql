SELECT
    student_id,
    s.school_id,
    count(DISTINCT event_date) AS active_days,
    max(day_number) AS last_active_day,
    coalesce(sum(if(isfinite(minutes_spent), minutes_spent, NULL)), 0) AS total_minutes,
    coalesce(sum(content_items_completed), 0)::BIGINT AS content_completed,
    count(DISTINCT event_date) / 90 AS active_day_rate
FROM clean_students s LEFT JOIN engagement_events USING (student_id)
GROUP BY student_id, s.school_id
