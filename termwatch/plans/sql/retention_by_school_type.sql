SELECT
    school_type,
    sum(submitted_assignment)::BIGINT AS submitted,
    sum(retained)::BIGINT AS retained,
    sum(retained) / nullif(sum(submitted_assignment), 0) AS assignment_to_retained_rate
FROM funnel_flags JOIN clean_schools USING (school_id)
GROUP BY school_type
