WITH outcomes AS (
    SELECT
        school_id,
        school_name,
        region,
        school_type,
        count(*) AS students,
        avg(dropped_out::INT) AS dropout_rate,
        favg(engagement_rate) AS avg_engagement_rate,
        favg(avg_assessment_score) AS avg_assessment_score,
        count(*) FILTER (risk_score >= 0.62) AS high_risk_students,
        any_value(implementation_quality) AS avg_implementation_quality
    FROM student_features
    WHERE school_name IS NOT NULL AND region IS NOT NULL AND school_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    round(45 * avg_engagement_rate + 0.3 * avg_assessment_score + 25 * (1 - dropout_rate), 9) AS engagement_index
FROM outcomes
