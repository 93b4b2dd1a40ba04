WITH reached AS (
    SELECT
        school_id,
        grade,
        count(*) FILTER (enrolled = 1) AS enrolled,
        count(*) FILTER (activated = 1) AS activated,
        count(*) FILTER (reached_three_active_days = 1) AS reached_three_active_days,
        count(*) FILTER (consumed_core_lessons = 1) AS consumed_core_lessons,
        count(*) FILTER (practiced_with_quizzes = 1) AS practiced_with_quizzes,
        count(*) FILTER (submitted_assignment = 1) AS submitted_assignment,
        count(*) FILTER (retained = 1) AS retained
    FROM funnel_flags
    GROUP BY school_id, grade
)
SELECT
    *,
    round(1000 * activated / nullif(enrolled, 0)) / 1000 AS enrolled_to_activated_rate,
    round(1000 * reached_three_active_days / nullif(activated, 0)) / 1000 AS activated_to_three_day_rate,
    round(1000 * consumed_core_lessons / nullif(reached_three_active_days, 0)) / 1000 AS three_day_to_lessons_rate,
    round(1000 * practiced_with_quizzes / nullif(consumed_core_lessons, 0)) / 1000 AS lessons_to_quiz_rate,
    round(1000 * submitted_assignment / nullif(practiced_with_quizzes, 0)) / 1000 AS quiz_to_assignment_rate,
    round(1000 * retained / nullif(submitted_assignment, 0)) / 1000 AS assignment_to_retained_rate
FROM reached
