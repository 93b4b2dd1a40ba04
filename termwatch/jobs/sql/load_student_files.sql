SELECT
    file_name,
    line_id,
    texts[1] AS student_id,
    texts[2] AS school_id,
    ints[3] AS grade,
    texts[4] AS gender,
    texts[5] AS socioeconomic_band,
    texts[6] AS device_access,
    texts[7] AS internet_quality,
    dates[8] AS enrollment_date,
    if(numbers[9] IS NULL, NULL, least(greatest(numbers[9], 0), 1)) AS baseline_engagement_score,
    numbers[10] AS dropout_probability,
    booleans[11] AS dropped_out,
    ints[12] AS dropout_day,
    dates[13] AS dropout_date
FROM upload_cells
WHERE dataset = 'students' AND reason IS NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name, student_id)
