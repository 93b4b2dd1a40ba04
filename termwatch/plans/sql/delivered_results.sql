-- Each learner's results as delivered, with a missing pass flag taken as a fail.
SELECT student_id, favg(if(isfinite(score), score, NULL)) AS avg_score, count(*) FILTER (passed) / count(*) AS pass_rate
FROM assessments
GROUP BY student_id
