SELECT
    school_id,
    grade,
    count(*) AS students,
    count(*) FILTER (risk_score >= 0.62) AS high_risk_students,
    count(*) FILTER (risk_score >= 0.62 AND NOT dropped_out) AS high_risk_enrolled
FROM student_features
GROUP BY school_id, grade
