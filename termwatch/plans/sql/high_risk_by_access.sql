SELECT
    internet_quality,
    device_access,
    count(*) AS students,
    count(*) FILTER (risk_score >= 0.62) AS high_risk_students,
    avg((risk_score >= 0.62)::INT) AS high_risk_rate
FROM student_features
GROUP BY internet_quality, device_access
