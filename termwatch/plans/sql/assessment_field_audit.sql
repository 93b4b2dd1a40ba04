WITH schedule(assessment_name, days_in) AS (
    VALUES ('Diagnostic', 3), ('Unit 1', 18), ('Unit 2', 32), ('Midterm', 48), ('Unit 3', 66), ('Final', 86)
), derived AS (
    SELECT
        student_id,
        assessment_name,
        assessment_date,
        DATE '2025-08-01' + days_in AS scheduled_date,
        if(isfinite(score), score, NULL) AS score,
        max_score,
        passed,
        if(isfinite(score), score, NULL) >= 60 AS derived_passed
    FROM assessments LEFT JOIN schedule USING (assessment_name)
)
SELECT
    *,
    (assessment_date = scheduled_date) IS NOT TRUE AS off_schedule,
    max_score IS DISTINCT FROM 100 AS max_score_differs,
    passed IS DISTINCT FROM derived_passed AS passed_differs
FROM derived
WHERE off_schedule OR max_score_differs OR passed_differs
