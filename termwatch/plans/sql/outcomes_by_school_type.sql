SELECT
    school_type,
    count(DISTINCT school_id) AS schools,
    count(*) AS students,
    avg(dropped_out::INT) AS dropout_rate,
    avg(engagement_rate) AS avg_engagement_rate
FROM student_features
WHERE school_type IS NOT NULL
GROUP BY school_type
