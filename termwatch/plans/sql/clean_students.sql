SELECT * REPLACE (
    CASE WHEN isfinite(baseline_engagement_score) THEN least(greatest(baseline_engagement_score, 0), 1) END
        AS baseline_engagement_score,
    if(isfinite(dropout_probability), dropout_probability, NULL) AS dropout_probability
)
FROM students
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY record_no) = 1
