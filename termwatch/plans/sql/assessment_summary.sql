SELECT
    student_id,
    count(*) AS assessments_taken,
    favg(score) AS avg_score,
    avg(passed::INT) AS pass_rate_known,
    count(*) FILTER (passed) / count(*) AS pass_rate_all
FROM clean_assessments
GROUP BY student_id
