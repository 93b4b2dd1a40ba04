WITH listed AS (
    SELECT *, dropout_date - (DATE '2025-07-31' + review_day) AS warning
    FROM weekly_queue_backfill JOIN clean_students USING (student_id)
), bands AS (
    SELECT
        review_day,
        risk_band,
        count(*) AS students,
        count(*) FILTER (dropped_out) AS later_dropouts,
        avg(dropped_out::INT) AS dropout_rate,
        median(warning) FILTER (dropped_out) AS median_warning_days,
        min(risk_score_100) AS fewest_points
    FROM listed
    GROUP BY ALL
)
SELECT review_day, risk_band, students, later_dropouts, dropout_rate, lift, cumulative_recall, median_warning_days
FROM bands b, LATERAL (
    SELECT
        avg(dropped_out::INT) AS base,
        avg((risk_score_100 >= fewest_points)::INT) FILTER (dropped_out) AS cumulative_recall
    FROM listed l
    WHERE l.review_day = b.review_day
), LATERAL (SELECT dropout_rate / nullif(base, 0) AS lift)
