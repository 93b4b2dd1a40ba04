SELECT * REPLACE (
    if(isfinite(teacher_student_ratio), teacher_student_ratio, NULL) AS teacher_student_ratio,
    if(isfinite(digital_readiness_score), digital_readiness_score, NULL) AS digital_readiness_score,
    if(isfinite(implementation_quality), implementation_quality, NULL) AS implementation_quality
)
FROM schools
QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY record_no) = 1
