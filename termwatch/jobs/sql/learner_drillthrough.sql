WITH days AS (
    SELECT
        student_id,
        'activity' AS entry_type,
        event_date AS entry_date,
        count(*) AS sessions,
        sum(minutes_spent) AS minutes_spent,
        sum(content_items_completed)::BIGINT AS content_completed,
        avg(accuracy_rate) AS avg_accuracy
    FROM clean_events
    GROUP BY student_id, event_date
), entries AS (
    SELECT
        *,
        (
            SELECT count(*)::INT FROM days other
            WHERE other.student_id = own.student_id AND own.entry_date - other.entry_date BETWEEN 0 AND 6
        ) AS active_days_7
    FROM days own
    UNION ALL BY NAME
    SELECT student_id, 'assessment' AS entry_type, assessment_date AS entry_date, assessment_name, score, passed
    FROM clean_assessments
)
SELECT
    student_id,
    row_number() OVER (PARTITION BY student_id ORDER BY entry_date, entry_type, assessment_name, score, passed)::INT
        AS entry_no,
    risk_band,
    entries.* EXCLUDE (student_id)
FROM entries JOIN clean_students USING (student_id) LEFT JOIN at_risk_queue USING (student_id)
