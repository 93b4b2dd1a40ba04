WITH enrolled AS (
    SELECT *, DATE '2025-07-31' + review_day AS review_date
    FROM (SELECT *, unnest([62, 69, 76, 83, 90]) AS review_day FROM clean_students)
    WHERE NOT dropped_out OR (dropped_out AND dropout_date > review_date)
), attended AS (
    SELECT
        s.student_id,
        review_day,
        count(DISTINCT event_date) FILTER (day_number > review_day - 30)
            < count(DISTINCT event_date) FILTER (day_number BETWEEN 1 AND 30) AS declining,
        review_day - coalesce(max(day_number), 0) AS inactive_days
    FROM enrolled s LEFT JOIN engagement_events e ON e.student_id = s.student_id AND day_number <= review_day
    GROUP BY s.student_id, review_day
), assessed AS (
    SELECT s.student_id, review_day, 2 * count(*) FILTER (passed) < count(*) AS failing
    FROM enrolled s LEFT JOIN assessments a ON a.student_id = s.student_id AND assessment_date <= review_date
    GROUP BY s.student_id, review_day
), banded AS (
    SELECT
        student_id,
        review_day,
        inactive_days,
        if(declining, 25, 0) + if(inactive_days >= 14, 25, 0) + if(failing, 20, 0)
            + if(internet_quality = 'Poor', 15, 0) + if(device_access = 'Shared phone', 10, 0)
            + if(socioeconomic_band = 'Low', 5, 0) AS risk_score_100,
        CASE
            WHEN risk_score_100 >= 70 THEN 'Critical'
            WHEN risk_score_100 >= 45 THEN 'High'
            WHEN risk_score_100 >= 25 THEN 'Moderate'
            ELSE 'Low'
        END AS risk_band
    FROM enrolled JOIN attended USING (student_id, review_day) JOIN assessed USING (student_id, review_day)
)
SELECT *, lag(risk_band) OVER (PARTITION BY student_id ORDER BY review_day) AS previous_band
FROM banded
