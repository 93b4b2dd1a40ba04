WITH described AS (
    SELECT c.*, (SELECT avg(completion_intensity) FROM student_features f WHERE f.school_id = c.school_id) AS completion
    FROM clean_schools c SEMI JOIN school_engagement_rankings USING (school_id)
), measured AS (
    SELECT school_id, measure, school_type, school_value
    FROM described, LATERAL (
        VALUES
            ('implementation_quality', implementation_quality),
            ('digital_readiness_score', digital_readiness_score),
            ('teacher_student_ratio', teacher_student_ratio),
            ('completion_intensity', completion)
    ) AS measures(measure, school_value)
), compared AS (
    SELECT
        own.*,
        count(peer.school_value) AS peer_schools,
        median(peer.school_value) AS peer_median,
        avg((round(peer.school_value, 9) < round(own.school_value, 9))::INT) AS share_below
    FROM measured own JOIN measured peer USING (measure, school_type)
    WHERE own.school_id IN (SELECT school_id FROM bottom_quartile_schools)
    GROUP BY ALL
)
SELECT *, (round(share_below, 9) = min(round(share_below, 9)) OVER (PARTITION BY school_id)) IS TRUE AS review_first
FROM compared
