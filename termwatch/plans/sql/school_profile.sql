SELECT
    school_id,
    school_name,
    students,
    avg_implementation_quality AS implementation_quality,
    avg_engagement_rate AS active_day_rate,
    dropout_rate,
    high_risk_students,
    (
        round(dropout_rate, 9) > round(avg(dropout_rate) OVER (), 9)
        AND round(avg_engagement_rate, 9) < round(avg(avg_engagement_rate) OVER (), 9)
        AND high_risk_students > round(avg(high_risk_students) OVER (), 9)
    ) IS TRUE AS coaching_priority
FROM school_engagement_rankings
