SELECT region, count(*) AS schools, avg(engagement_index) AS avg_engagement_index
FROM school_engagement_rankings
GROUP BY region
