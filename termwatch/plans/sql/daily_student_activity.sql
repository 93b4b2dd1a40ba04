SELECT
    student_id,
    school_id,
    event_date AS activity_date,
    count(*) AS sessions,
    sum(if(isfinite(minutes_spent), minutes_spent, NULL)) AS minutes_spent,
    sum(content_items_completed)::BIGINT AS content_completed,
    avg(if(isfinite(accuracy_rate), accuracy_rate, NULL)) AS avg_accuracy
FROM engagement_events
GROUP BY student_id, school_id, event_date
