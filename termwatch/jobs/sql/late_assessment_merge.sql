SELECT *, NULL::BIGINT AS line_id FROM clean_assessments
UNION ALL BY NAME
SELECT *
FROM load_assessment_files late
WHERE NOT EXISTS (
    FROM clean_assessments kept
    WHERE (kept.student_id, kept.assessment_name, kept.score) = (late.student_id, late.assessment_name, late.score)
        AND kept.assessment_date IS NOT DISTINCT FROM late.assessment_date
)
QUALIFY line_id = min(line_id) OVER (PARTITION BY student_id, assessment_name, assessment_date, score)
