WITH dated AS (
    SELECT student_id, grade, event_id, activity_type, event_date - enrollment_date AS wait
    FROM clean_students JOIN engagement_events USING (student_id)
    WHERE wait IS NOT NULL
), reached AS (
    SELECT
        grade,
        min(wait) FILTER (event_id IS NOT NULL) AS activated,
        list_sort(list(DISTINCT wait))[3] AS reached_three_active_days,
        list_sort(list(wait) FILTER (activity_type = 'lesson_view'))[5] AS consumed_core_lessons,
        list_sort(list(wait) FILTER (activity_type = 'quiz_attempt'))[3] AS practiced_with_quizzes,
        min(wait) FILTER (activity_type = 'assignment_submit') AS submitted_assignment
    FROM dated
    GROUP BY student_id, grade
)
SELECT grade, stage, count(*) AS learners, quantile_cont(wait, 0.5) AS median_days, quantile_cont(wait, 0.9) AS p90_days
FROM reached UNPIVOT (wait FOR stage IN (COLUMNS(* EXCLUDE (grade))))
GROUP BY grade, stage
