SELECT * EXCLUDE (received_at) REPLACE (
    CASE WHEN isfinite(minutes_spent) THEN least(greatest(minutes_spent, 0), 180) END AS minutes_spent,
    CASE WHEN isfinite(accuracy_rate) THEN least(greatest(accuracy_rate, 0), 1) END AS accuracy_rate
)
FROM engagement_events
WHERE event_id IS NOT NULL AND student_id IS NOT NULL AND school_id IS NOT NULL AND event_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_no) = 1
