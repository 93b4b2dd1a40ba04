WITH totals AS (
    SELECT
        count(*) AS learners,
        sum(active_days) AS days,
        count(*) FILTER (NOT dropped_out) AS stayed,
        nullif(count(dropped_out), 0) AS known
    FROM student_features
)
SELECT
    learners AS total_students,
    days / (90 * learners) AS avg_engagement_rate,
    stayed / known AS retention_rate,
    format('{:,}', learners) AS total_students_label,
    format('{:.1f}%', round(1000 * days / (90 * learners)) / 10) AS engagement_label,
    format('{:.1f}%', round(1000 * stayed / known) / 10) AS retention_label
FROM totals
