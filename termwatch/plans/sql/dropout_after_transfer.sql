WITH evidence AS (
    SELECT student_id, event_date, min(school_id) AS school_id
    FROM clean_events SEMI JOIN clean_schools USING (school_id)
    GROUP BY student_id, event_date
    HAVING count(DISTINCT school_id) = 1
), confirmed AS (
    SELECT * FROM evidence QUALIFY school_id = lag(school_id) OVER (PARTITION BY student_id ORDER BY event_date)
), moves AS (
    SELECT * FROM confirmed QUALIFY school_id != lag(school_id) OVER (PARTITION BY student_id ORDER BY event_date)
), timed AS (
    SELECT today, quiet_days, leaves, today - 1 - max(event_date) FILTER (event_date >= DATE '2025-08-01') AS passed
    FROM enrolled_days LEFT JOIN moves ON moves.student_id = enrolled_days.student_id AND event_date < today
    GROUP BY enrolled_days.student_id, today, quiet_days, leaves
), counted AS (
    SELECT
        today,
        quiet_days,
        CASE WHEN passed >= 28 THEN 28 WHEN passed >= 7 THEN 7 WHEN passed >= 0 THEN 0 END AS days_since_move,
        count(*) AS at_risk,
        count(*) FILTER (leaves) AS leavers
    FROM timed
    GROUP BY ALL
), compared AS (
    SELECT *, sum(at_risk) OVER alike AS n, sum(leavers) OVER alike AS d
    FROM counted
    WINDOW alike AS (PARTITION BY today, quiet_days)
)
SELECT
    days_since_move,
    sum(at_risk)::BIGINT AS learner_days,
    sum(leavers)::BIGINT AS dropouts,
    dropouts / learner_days AS daily_risk,
    sum(d * at_risk / n) AS expected_dropouts,
    dropouts / nullif(expected_dropouts, 0) AS dropout_ratio,
    (dropouts - expected_dropouts) ** 2
        / nullif(sum(d * (at_risk / n) * (1 - at_risk / n) * (n - d) / greatest(n - 1, 1)), 0) AS logrank_chi2,
    logrank_chi2 > 3.841458821 AS differs
FROM compared
GROUP BY days_since_move
