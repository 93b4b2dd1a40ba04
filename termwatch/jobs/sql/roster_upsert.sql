WITH starting AS (
    SELECT * EXCLUDE (record_no) FROM clean_students
), latest AS (
    SELECT u.* EXCLUDE (file_name, line_id)
    FROM load_student_files u JOIN upload_lines l ON l.line_id = u.line_id
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY uploaded_at DESC, u.line_id DESC) = 1
), changed AS (
    SELECT * FROM latest EXCEPT SELECT * FROM starting
)
SELECT *, if(student_id IN (SELECT student_id FROM starting), 'updated', 'inserted') AS change_type FROM changed
UNION ALL
SELECT *, 'unchanged' FROM starting ANTI JOIN changed USING (student_id)
