WITH parts AS (
    SELECT
        student_id,
        round(0.34 * (1 - engagement_rate), 9) AS activity_part,
        round(0.22e0 * inactive_days_since_last_activity / 90, 9) AS inactivity_part,
        if(engagement_momentum < 0, 0.18e0, 0) AS momentum_part,
        round(0.16 * (1 - pass_rate), 9) AS academic_part,
        if(internet_quality = 'Poor', 0.10e0, 0) AS access_part,
        risk_score,
        risk_score >= 0.62 AS high_risk,
        [activity_part, inactivity_part, momentum_part, academic_part, access_part] AS sizes
    FROM student_features
)
SELECT
    * EXCLUDE (sizes),
    ['activity', 'inactivity', 'momentum', 'academic', 'access'][list_position(sizes, list_max(sizes))] AS main_driver
FROM parts
