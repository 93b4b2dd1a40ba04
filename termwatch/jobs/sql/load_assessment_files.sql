SELECT
    line_id,
    texts[1] AS student_id,
    texts[2] AS school_id,
    texts[3] AS assessment_name,
    dates[4] AS assessment_date,
    least(greatest(numbers[5], 0), 100) AS score,
    ints[6] AS max_score,
    booleans[7] AS passed
FROM upload_cells
WHERE dataset = 'assessments' AND reason IS NULL
