WITH placed AS (
    SELECT
        *,
        round(engagement_rate, 9) <= round(quantile_cont(engagement_rate, 0.3) OVER (), 9) AS is_low,
        round(engagement_rate, 9) >= round(quantile_cont(engagement_rate, 0.7) OVER (), 9) AS is_high,
        CASE
            WHEN is_low OR engagement_momentum < 0 OR risk_score >= 0.62 THEN 1
            WHEN avg_assessment_score < 60 THEN 2
            WHEN is_high AND avg_assessment_score >= 72 THEN 4
            ELSE 3
        END AS segment_order
    FROM student_features
)
SELECT
    student_id,
    school_id,
    engagement_rate,
    engagement_momentum,
    avg_assessment_score,
    risk_score,
    ['Needs Re-engagement', 'Assessment Strugglers', 'Steady Participants', 'High Performers'][segment_order]
        AS engagement_segment,
    segment_order
FROM placed
