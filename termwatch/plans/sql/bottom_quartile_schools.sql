SELECT
    school_id,
    school_name,
    students,
    dropout_rate,
    avg_engagement_rate,
    high_risk_students,
    engagement_index,
    low AS cutoff
FROM school_quartiles
WHERE engagement_index <= round(low, 9)
