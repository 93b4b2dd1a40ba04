WITH counted AS (
    SELECT
        student_id,
        s.school_id,
        grade,
        dropped_out,
        count(DISTINCT event_date) AS active_days,
        count(event_id) AS sessions,
        count(*) FILTER (activity_type = 'lesson_view') AS lesson_views,
        count(*) FILTER (activity_type = 'quiz_attempt') AS quiz_attempts,
        count(*) FILTER (activity_type = 'assignment_submit') AS assignment_submits
    FROM clean_students s LEFT JOIN engagement_events USING (student_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (dropped_out),
    1 AS enrolled,
    (sessions >= 1)::INT AS activated,
    (active_days >= 3)::INT AS reached_three_active_days,
    (lesson_views >= 5)::INT AS consumed_core_lessons,
    (quiz_attempts >= 3)::INT AS practiced_with_quizzes,
    (assignment_submits >= 1)::INT AS submitted_assignment,
    (active_days >= 21 AND dropped_out IS FALSE)::INT AS retained
FROM counted
