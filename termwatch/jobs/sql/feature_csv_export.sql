SELECT
    nullif(student_id, '') AS student_id,
    nullif(school_name, '') AS school_name,
    nullif(device_access, '') AS device_access,
    nullif(internet_quality, '') AS internet_quality,
    enrollment_date,
    dropped_out,
    dropout_day,
    total_sessions,
    avg_accuracy,
    risk_score
FROM student_features
