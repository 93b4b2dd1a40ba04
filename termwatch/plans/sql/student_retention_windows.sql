WITH offsets AS (
    SELECT DISTINCT s.*, event_date, event_date - enrollment_date AS days_in
    FROM clean_students s LEFT JOIN engagement_events USING (student_id)
)
SELECT
    student_id,
    enrollment_date - (isodow(enrollment_date) - 1)::INT AS enrollment_week,
    grade,
    socioeconomic_band,
    count(event_date) AS term_active_days,
    count(*) FILTER (days_in BETWEEN 0 AND 6) AS week_1_activation_days,
    count(*) FILTER (days_in BETWEEN 7 AND 13) AS week_2_return_days,
    count(*) FILTER (days_in BETWEEN 0 AND 29) AS month_1_retention_days,
    count(*) FILTER (days_in BETWEEN 60 AND 89) AS final_month_retention_days
FROM offsets
GROUP BY ALL
