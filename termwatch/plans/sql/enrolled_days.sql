-- Every day of every learner's enrollment, with the band of silence that they were in when it began.
WITH present AS (
    SELECT
        student_id,
        DATE '2025-07-31' + number::INT AS today,
        greatest(enrollment_date, DATE '2025-08-01') - 1 AS eve,
        dropped_out AND dropout_date = today AS leaves
    FROM clean_students, range(1, 91) AS days(number)
    WHERE enrollment_date <= today AND (dropped_out IS FALSE OR dropped_out AND dropout_date >= today)
), silent AS (
    SELECT present.student_id, today, leaves, today - 1 - greatest(eve, max(event_date)) AS silence
    FROM present LEFT JOIN clean_events ON clean_events.student_id = present.student_id AND event_date < today
    GROUP BY present.student_id, today, leaves, eve
)
SELECT
    student_id,
    today,
    leaves,
    CASE
        WHEN silence >= 28 THEN 28 WHEN silence >= 14 THEN 14 WHEN silence >= 7 THEN 7 WHEN silence >= 3 THEN 3 ELSE 0
    END AS quiet_days
FROM silent
