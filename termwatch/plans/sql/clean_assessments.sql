SELECT * REPLACE (least(greatest(score, 0), 100) AS score)
FROM assessments
WHERE student_id IS NOT NULL AND assessment_name IS NOT NULL AND isfinite(score)
