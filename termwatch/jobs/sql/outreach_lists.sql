WITH enrolled AS (
    SELECT
        student_id, school_id, grade, engagement_momentum, inactive_days_since_last_activity AS inactive_days,
        pass_rate, risk_score
    FROM student_features WHERE NOT dropped_out
)
SELECT student_id, 're_engagement' AS list_name, * EXCLUDE (student_id)
FROM enrolled WHERE engagement_momentum < 0 OR inactive_days >= 14 OR risk_score >= 0.62
UNION ALL
SELECT student_id, 'academic_support', * EXCLUDE (student_id)
FROM enrolled WHERE inactive_days < 14 AND pass_rate < 0.5
