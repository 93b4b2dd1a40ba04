SELECT
    c.school_id,
    school_name,
    region,
    school_type,
    urbanicity,
    implementation_quality,
    count(*) AS student_count,
    sum(active_days) / (90 * count(*)) AS active_day_rate,
    count(*) FILTER (last_active_day >= 76) / count(*) AS recent_active_rate,
    count(*) FILTER (dropped_out) / count(*) AS dropout_rate,
    count(*) FILTER (dropped_out IS NOT TRUE) / count(*) AS retention_rate,
    favg(coalesce(avg_score, 0)) AS avg_assessment_score,
    avg(total_minutes) AS minutes_per_student,
    avg(content_completed) AS completions_per_student,
    avg(coalesce(r.pass_rate, 0)) AS pass_rate
FROM clean_schools c
JOIN clean_students USING (school_id)
JOIN student_term_engagement USING (student_id)
LEFT JOIN delivered_results r USING (student_id)
GROUP BY ALL
