SELECT
    school_id,
    engagement_segment,
    count(*) AS students,
    count(*) / sum(count(*)) OVER (PARTITION BY school_id) AS share_of_school
FROM student_segments
WHERE school_id IS NOT NULL
GROUP BY school_id, engagement_segment
