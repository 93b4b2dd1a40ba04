WITH largest AS (
    SELECT * FROM segment_summary ORDER BY students DESC, engagement_segment LIMIT 1
)
SELECT
    (SELECT count(*) FROM school_engagement_rankings) AS schools,
    count(*) AS students,
    avg(dropped_out::INT) AS dropout_rate,
    avg((risk_score >= 0.62)::INT) AS high_risk_rate,
    (SELECT engagement_segment FROM largest) AS largest_segment,
    (SELECT students FROM largest) AS largest_segment_students,
    (SELECT dropout_rate FROM largest) AS largest_segment_dropout_rate
FROM student_features
