WITH odds AS (
    SELECT
        student_id,
        school_id,
        -2.35 + 3.2 * (1 - baseline_engagement_score) - 0.0058 * implementation_quality
            + if(device_access = 'Shared phone', 0.55, 0) + if(internet_quality = 'Poor', 0.46, 0)
            + if(socioeconomic_band = 'Low', 0.38, 0) + if(grade >= 10, 0.22, 0) AS x
    FROM clean_students LEFT JOIN clean_schools USING (school_id)
)
SELECT
    student_id,
    school_id,
    if(x IS NULL, NULL, round(least(greatest(1 / (1 + exp(-x)), 0.03), 0.72), 3)) AS probability
FROM odds
