SELECT
    file_name,
    line_id,
    texts[1] AS school_id,
    texts[2] AS school_name,
    texts[3] AS region,
    texts[4] AS school_type,
    texts[5] AS urbanicity,
    numbers[6] AS teacher_student_ratio,
    numbers[7] AS digital_readiness_score,
    numbers[8] AS implementation_quality
FROM upload_cells
WHERE dataset = 'schools' AND reason IS NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name, school_id)
