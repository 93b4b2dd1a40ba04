SELECT
    student_id,
    event_date,
    count(*) AS sessions,
    sum(minutes_spent) AS minutes_spent,
    sum(content_items_completed)::BIGINT AS content_completed,
    avg(accuracy_rate) AS avg_accuracy,
    (event_date - lag(event_date) OVER (PARTITION BY student_id ORDER BY event_date))::INT AS days_since_previous
FROM clean_events
WHERE student_id IN (SELECT student_id FROM at_risk_queue WHERE risk_band IN ('Critical', 'High'))
GROUP BY student_id, event_date
