WITH expected AS (
    SELECT
        student_id,
        school_id,
        0.52 + 0.0018 * digital_readiness_score + 0.0022 * implementation_quality
            + MAP {'Shared phone': -0.18, 'Own phone': 0, 'Tablet': 0.08, 'Laptop/Desktop': 0.14}[device_access]
            + MAP {'Poor': -0.18, 'Moderate': 0, 'Good': 0.12}[internet_quality]
            + MAP {'Low': -0.12, 'Middle': 0.02, 'High': 0.11}[socioeconomic_band]
            - 0.015 * (grade - avg(grade) OVER ()) AS value
    FROM clean_students LEFT JOIN clean_schools USING (school_id)
)
SELECT
    student_id,
    school_id,
    if(value IS NULL, NULL, round(least(greatest(value, 0.05), 0.98)::DECIMAL(38, 13), 3)::DOUBLE) AS propensity
FROM expected
