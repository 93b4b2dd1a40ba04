SELECT
    dataset,
    file_name,
    line_no,
    line_id,
    reason,
    CASE reason
        WHEN 'missing_value' THEN first_missing
        WHEN 'invalid_date' THEN CASE dataset
            WHEN 'students' THEN 'enrollment_date' WHEN 'assessments' THEN 'assessment_date' ELSE 'event_date'
        END
    END AS faulty_column,
    line_text
FROM upload_cells
WHERE reason IS NOT NULL
