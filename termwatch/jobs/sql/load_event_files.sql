SELECT
    line_id,
    texts[1] AS event_id,
    texts[2] AS student_id,
    texts[3] AS school_id,
    dates[4] AS event_date,
    ints[5] AS day_number,
    texts[6] AS activity_type,
    if(numbers[7] IS NULL, NULL, least(greatest(numbers[7], 0), 180)) AS minutes_spent,
    ints[8] AS content_items_completed,
    ints[9] AS correct_answers,
    ints[10] AS attempted_questions,
    if(numbers[11] IS NULL, NULL, least(greatest(numbers[11], 0), 1)) AS accuracy_rate
FROM upload_cells
WHERE dataset = 'engagement_events' AND reason IS NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY event_id)
