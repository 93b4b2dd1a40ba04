SELECT
    engagement_segment,
    segment_order,
    count(*) AS students,
    avg(dropped_out::INT) AS dropout_rate,
    avg(engagement_rate) AS avg_engagement_rate,
    avg(avg_assessment_score) AS avg_assessment_score,
    avg(risk_score) AS avg_risk_score,
    [
        'contact sequence and low-bandwidth reminders',
        'academic support or tutoring',
        'maintain cadence',
        'enrichment and peer leadership opportunities'
    ][segment_order] AS recommendation
FROM student_segments JOIN clean_students USING (student_id)
GROUP BY engagement_segment, segment_order
