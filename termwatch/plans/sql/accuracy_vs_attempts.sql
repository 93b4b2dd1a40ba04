SELECT
    student_id,
    coalesce(sum(attempted_questions), 0)::BIGINT AS attempted_questions,
    avg(if(isfinite(accuracy_rate), accuracy_rate, NULL)) AS accuracy_rate,
    any_value(grade) AS grade
FROM engagement_events LEFT JOIN clean_students USING (student_id)
WHERE student_id IS NOT NULL
GROUP BY student_id
ORDER BY md5('42:' || student_id), student_id
LIMIT 1200
