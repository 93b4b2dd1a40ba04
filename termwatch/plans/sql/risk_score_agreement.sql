SELECT
    risk_band,
    risk_score >= 0.62 AS high_risk,
    count(*) AS students,
    count(*) / sum(count(*)) OVER (PARTITION BY risk_band) AS share_of_band,
    avg(risk_score_100) AS avg_points,
    avg(risk_score) AS avg_risk_score,
    count(*) FILTER (declining_engagement_flag <> (engagement_momentum < 0)::INT) AS decline_mismatches
FROM at_risk_queue JOIN student_features USING (student_id)
GROUP BY risk_band, high_risk
