SELECT
    student_id, school_id, early_active_days, recent_active_days, inactive_days, risk_score_100, risk_band,
    recommended_action
FROM at_risk_queue
