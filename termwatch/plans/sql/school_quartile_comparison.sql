SELECT
    'top_quartile' AS quartile,
    count(*) AS schools,
    avg(dropout_rate) AS dropout_rate,
    avg(avg_engagement_rate) AS engagement_rate
FROM school_quartiles WHERE engagement_index >= round(high, 9)
UNION ALL
SELECT 'bottom_quartile', count(*), avg(dropout_rate), avg(avg_engagement_rate)
FROM school_quartiles WHERE engagement_index <= round(low, 9)
