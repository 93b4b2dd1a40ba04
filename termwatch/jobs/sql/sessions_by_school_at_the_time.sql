-- Every spell is tested against every session and result of its learner.
WITH facts AS (
    SELECT student_id AS learner, event_date AS dated, school_id AS logged_at, true AS is_session FROM clean_events
    UNION ALL
    SELECT student_id, assessment_date, school_id, false FROM clean_assessments
)
SELECT
    school_history.*,
    count(*) FILTER (is_session) AS sessions,
    count(*) FILTER (is_session AND logged_at IS DISTINCT FROM school_id) AS stray_sessions,
    count(*) FILTER (NOT is_session) AS assessments
FROM school_history
LEFT JOIN facts ON learner = student_id AND dated BETWEEN coalesce(valid_from, dated) AND coalesce(valid_to, dated)
GROUP BY ALL
