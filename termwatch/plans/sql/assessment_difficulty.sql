WITH attempts AS (
    SELECT student_id, assessment_name, list(score ORDER BY assessment_date NULLS LAST, score) AS scores
    FROM (SELECT DISTINCT student_id, assessment_name, assessment_date, score FROM clean_assessments)
    GROUP BY ALL
), roster AS (
    SELECT student_id, grade, count(*) OVER (PARTITION BY grade) AS grade_size FROM clean_students
)
SELECT
    grade,
    assessment_name,
    count(*) AS learners,
    count(*) / grade_size AS participation_rate,
    avg(scores[1]) AS avg_first_score,
    median(scores[1]) AS median_first_score,
    avg((scores[1] >= 60)::INT) AS first_pass_rate,
    count(*) FILTER (len(scores) > 1) AS retakers,
    round(avg(scores[-1] - scores[1]) FILTER (len(scores) > 1), 9) AS avg_retake_gain,
    count(*) FILTER (scores[1] < 60 AND scores[-1] >= 60) AS recovered
FROM attempts JOIN roster USING (student_id)
GROUP BY grade, assessment_name, grade_size
