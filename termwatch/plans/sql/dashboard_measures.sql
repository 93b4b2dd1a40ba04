SELECT
    count(*) AS students,
    (SELECT count(DISTINCT school_id) FROM schools) AS schools,
    (SELECT count(DISTINCT student_id) FROM clean_events) AS active_students,
    avg(engagement_rate) AS active_day_rate,
    avg((dropped_out IS TRUE)::INT) AS dropout_rate,
    count(*) FILTER (risk_score >= 0.62) AS high_risk_students,
    avg(avg_assessment_score) AS avg_assessment_score,
    (SELECT avg(engagement_index) FROM school_engagement_rankings) AS engagement_index
FROM student_features
