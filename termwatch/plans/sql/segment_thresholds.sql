WITH of_learners AS (
    SELECT
        round(engagement_rate, 9) AS value,
        quantile_cont(engagement_rate, 0.3) OVER () AS low,
        quantile_cont(engagement_rate, 0.7) OVER () AS high
    FROM student_features
), of_schools AS (
    SELECT engagement_index AS value, low, high FROM school_quartiles
)
SELECT
    'low_engagement' AS threshold_name,
    max(low) AS cutoff,
    count(value) AS population,
    count(*) FILTER (value <= round(low, 9)) AS members
FROM of_learners
UNION ALL SELECT 'high_engagement', max(high), count(value), count(*) FILTER (value >= round(high, 9)) FROM of_learners
UNION ALL SELECT 'bottom_quartile', max(low), count(value), count(*) FILTER (value <= round(low, 9)) FROM of_schools
UNION ALL SELECT 'top_quartile', max(high), count(value), count(*) FILTER (value >= round(high, 9)) FROM of_schools
