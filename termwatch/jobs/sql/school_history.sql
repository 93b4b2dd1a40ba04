WITH evidence AS (
    SELECT student_id, event_date, min(school_id) AS school_id
    FROM clean_events SEMI JOIN clean_schools USING (school_id)
    GROUP BY student_id, event_date
    HAVING count(DISTINCT school_id) = 1
), confirming AS (
    SELECT * FROM evidence QUALIFY school_id = lead(school_id) OVER (PARTITION BY student_id ORDER BY event_date)
), starts AS (
    SELECT * FROM confirming
    QUALIFY school_id IS DISTINCT FROM lag(school_id) OVER (PARTITION BY student_id ORDER BY event_date)
)
SELECT
    student_id,
    (row_number() OVER by_date)::INT AS spell_no,
    coalesce(starts.school_id, roster.school_id) AS school_id,
    roster.school_id AS roster_school_id,
    if(spell_no > 1, event_date, NULL) AS valid_from,
    lead(event_date) OVER by_date - 1 AS valid_to
FROM clean_students roster LEFT JOIN starts USING (student_id)
WINDOW by_date AS (PARTITION BY student_id ORDER BY event_date)
