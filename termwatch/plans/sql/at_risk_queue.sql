SELECT
    student_id,
    s.school_id,
    grade,
    device_access,
    internet_quality,
    socioeconomic_band,
    early_active_days,
    recent_active_days,
    90 - coalesce(last_active_day, 0) AS inactive_days,
    round(coalesce(r.avg_score, 0)::DECIMAL(38, 11), 1)::DOUBLE AS avg_score,
    round(coalesce(r.pass_rate, 0)::DECIMAL(38, 13), 3)::DOUBLE AS pass_rate,
    (recent_active_days < early_active_days)::INT AS declining_engagement_flag,
    (inactive_days >= 14)::INT AS inactive_14_day_flag,
    (coalesce(r.pass_rate, 0) < 0.5)::INT AS low_pass_rate_flag,
    (internet_quality IS NOT DISTINCT FROM 'Poor')::INT AS poor_internet_flag,
    (device_access IS NOT DISTINCT FROM 'Shared phone')::INT AS shared_device_flag,
    25 * declining_engagement_flag + 25 * inactive_14_day_flag + 20 * low_pass_rate_flag + 15 * poor_internet_flag
        + 10 * shared_device_flag + 5 * (socioeconomic_band IS NOT DISTINCT FROM 'Low')::INT AS risk_score_100,
    CASE
        WHEN risk_score_100 >= 70 THEN 'Critical'
        WHEN risk_score_100 >= 45 THEN 'High'
        WHEN risk_score_100 >= 25 THEN 'Moderate'
        ELSE 'Low'
    END AS risk_band,
    CASE
        WHEN inactive_14_day_flag THEN 'Call or message guardian within 48 hours'
        WHEN low_pass_rate_flag THEN 'Assign academic support'
        WHEN declining_engagement_flag THEN 'Send re-engagement nudge'
        ELSE 'Monitor'
    END AS recommended_action
FROM clean_students s
JOIN engagement_windows USING (student_id)
LEFT JOIN delivered_results r USING (student_id)
WHERE dropped_out IS FALSE
