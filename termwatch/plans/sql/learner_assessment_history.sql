SELECT
    student_id,
    row_number() OVER (
        PARTITION BY student_id ORDER BY assessment_date NULLS LAST, assessment_name, score, passed NULLS LAST
    )::INT AS sitting_no,
    assessment_name,
    assessment_date,
    score,
    passed
FROM clean_assessments
WHERE student_id IN (SELECT student_id FROM at_risk_queue WHERE risk_band IN ('Critical', 'High'))
