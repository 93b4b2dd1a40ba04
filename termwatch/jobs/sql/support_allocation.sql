WITH capacities AS (
    SELECT
        school_id,
        3 * greatest(1, ceil(count(*) * least(greatest(teacher_student_ratio, 0), 1)::DECIMAL(18, 15))) AS places
    FROM clean_students JOIN clean_schools USING (school_id)
    GROUP BY school_id, teacher_student_ratio
), claims AS (
    SELECT
        student_id,
        school_id,
        grade,
        risk_score,
        row_number() OVER (ORDER BY risk_score DESC, student_id) AS priority,
        coalesce(places, 0)::BIGINT AS school_capacity,
        row_number() OVER (PARTITION BY school_id ORDER BY risk_score DESC, student_id) <= school_capacity AS fits
    FROM student_features LEFT JOIN capacities USING (school_id)
    WHERE NOT dropped_out AND risk_score >= 0.62
), counted AS (
    SELECT *, count(*) FILTER (fits) OVER (ORDER BY priority) - fits::INT AS taken
    FROM claims, (SELECT count(*) // 20 AS budget FROM clean_students WHERE NOT dropped_out)
)
SELECT
    * EXCLUDE (fits, budget, taken),
    CASE
        WHEN taken >= budget THEN 'over_budget'
        WHEN NOT fits THEN 'school_full'
        ELSE 'allocated'
    END AS status,
    if(status = 'allocated', taken + 1, NULL) AS place_no
FROM counted
