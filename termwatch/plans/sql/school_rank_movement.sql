WITH attended AS (
    SELECT student_id, count(DISTINCT event_date) AS active_days, max(day_number) AS last_day
    FROM engagement_events WHERE day_number <= 83 GROUP BY student_id
), scored AS (
    SELECT student_id, favg(if(isfinite(score), score, NULL)) AS avg_score
    FROM assessments WHERE assessment_date <= DATE '2025-10-22' GROUP BY student_id
), week_ago AS (
    SELECT
        school_id,
        35 * avg(coalesce(active_days, 0)) / 83
            + 15 * count(*) FILTER (last_day >= 69) / count(*)
            + favg(coalesce(avg_score, 0)) / 5
            + 20 - 20 * count(*) FILTER (dropped_out AND (dropout_date > DATE '2025-10-22') IS NOT TRUE) / count(*)
            + any_value(implementation_quality) / 10 AS total
    FROM clean_students
    JOIN clean_schools USING (school_id)
    LEFT JOIN attended USING (student_id)
    LEFT JOIN scored USING (student_id)
    GROUP BY school_id
)
SELECT
    school_id,
    rank() OVER (ORDER BY round(total, 9) DESC NULLS LAST)::INT AS earlier_rank,
    school_rank AS later_rank,
    earlier_rank - later_rank AS rank_movement
FROM school_ranking JOIN week_ago USING (school_id)
