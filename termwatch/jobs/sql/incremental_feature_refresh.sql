WITH refreshed AS (
    SELECT
        student_id,
        count(*) FILTER (fate = 'inserted') AS new_sessions,
        count(DISTINCT event_date) AS active_days,
        count(*) AS total_sessions,
        coalesce(sum(minutes_spent), 0) AS total_minutes,
        coalesce(avg(accuracy_rate), median(avg(accuracy_rate)) OVER ()) AS avg_accuracy,
        coalesce(max(day_number), 0) AS last_active_day,
        count(*) FILTER (day_number BETWEEN 61 AND 90) - count(*) FILTER (day_number BETWEEN 1 AND 30)
            AS engagement_momentum
    FROM merged_events SEMI JOIN students USING (student_id)
    WHERE fate <> 'ignored'
    GROUP BY student_id
)
SELECT
    r.*,
    f.risk_score AS risk_score_before,
    round(least(1, greatest(0,
        0.34 * (1 - r.active_days / 90) + 0.22 * (1 - r.last_active_day / 90) + 0.16 * (1 - pass_rate)
        + if(r.engagement_momentum < 0, 0.18, 0) + if(internet_quality = 'Poor', 0.10, 0)
    )), 9) AS risk_score
FROM refreshed r JOIN student_features f USING (student_id)
WHERE new_sessions > 0
