WITH filled AS (
    SELECT
        s.* EXCLUDE (record_no),
        c.* EXCLUDE (school_id, record_no),
        coalesce(active_days, 0) AS active_days,
        coalesce(total_sessions, 0) AS total_sessions,
        coalesce(total_minutes, 0) AS total_minutes,
        coalesce(avg_minutes_per_session, 0) AS avg_minutes_per_session,
        coalesce(total_content_completed, 0) AS total_content_completed,
        coalesce(avg_accuracy, median(avg_accuracy) OVER ()) AS avg_accuracy,
        coalesce(last_active_day, 0) AS last_active_day,
        coalesce(recent_sessions, 0) AS recent_sessions,
        coalesce(early_sessions, 0) AS early_sessions,
        coalesce(engagement_momentum, 0) AS engagement_momentum,
        coalesce(assessments_taken, 0) AS assessments_taken,
        round(coalesce(avg_score, median(avg_score) OVER ()), 9) AS avg_assessment_score,
        coalesce(pass_rate_known, 0) AS pass_rate
    FROM clean_students s
    LEFT JOIN clean_schools c ON c.school_id = s.school_id
    LEFT JOIN event_features e ON e.student_id = s.student_id
    LEFT JOIN assessment_summary a ON a.student_id = s.student_id
)
SELECT
    *,
    active_days / 90 AS engagement_rate,
    coalesce(total_minutes / nullif(active_days, 0), 0) AS minutes_per_active_day,
    total_content_completed / 90 AS completion_intensity,
    90 - last_active_day AS inactive_days_since_last_activity,
    round(least(1, greatest(0,
        0.34 * (1 - engagement_rate) + 0.22e0 * inactive_days_since_last_activity / 90 + 0.16 * (1 - pass_rate)
        + if(engagement_momentum < 0, 0.18, 0) + if(internet_quality = 'Poor', 0.10, 0)
    )), 9) AS risk_score
FROM filled
