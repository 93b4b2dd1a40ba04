WITH totals AS (
    SELECT [
        count(*),
        count(*) FILTER (activated = 1),
        count(*) FILTER (reached_three_active_days = 1),
        count(*) FILTER (consumed_core_lessons = 1),
        count(*) FILTER (practiced_with_quizzes = 1),
        count(*) FILTER (submitted_assignment = 1),
        count(*) FILTER (active_days >= 21 AND dropped_out IS NOT TRUE)
    ] AS counts
    FROM funnel_flags JOIN clean_students USING (student_id)
)
SELECT
    unnest([1, 2, 3, 4, 5, 6, 7]) AS stage_order,
    unnest(['Enrolled', 'Activated', '3+ Active Days', '5+ Lessons', '3+ Quizzes', 'Submitted Assignment', 'Retained'])
        AS stage,
    unnest(counts) AS learners,
    unnest(counts) / nullif(counts[1], 0) AS share_of_enrolled
FROM totals
