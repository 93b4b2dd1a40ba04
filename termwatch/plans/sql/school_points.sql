-- The unrounded components of the five-part index.
SELECT
    *,
    35 * active_day_rate AS engagement,
    15 * recent_active_rate AS recency,
    avg_assessment_score / 5 AS assessment,
    20 * retention_rate AS retention,
    implementation_quality / 10 AS implementation,
    engagement + recency + assessment + retention + implementation AS total
FROM school_metrics
WHERE student_count >= 20
