SELECT
    enrollment_week,
    grade,
    socioeconomic_band,
    count(*) AS cohort_size,
    round(1000 * count(*) FILTER (week_1_activation_days >= 1) / count(*)) / 1000 AS week_1_activation_rate,
    round(1000 * count(*) FILTER (week_2_return_days >= 1) / count(*)) / 1000 AS week_2_return_rate,
    round(1000 * count(*) FILTER (month_1_retention_days >= 7) / count(*)) / 1000 AS month_1_retention_rate,
    round(1000 * count(*) FILTER (final_month_retention_days >= 4) / count(*)) / 1000 AS final_month_retention_rate,
    round(10 * sum(term_active_days) / count(*)) / 10 AS avg_term_active_days
FROM student_retention_windows
GROUP BY ALL
HAVING cohort_size >= 25
