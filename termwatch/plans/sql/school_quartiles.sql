-- The rankings with the lower and the upper quartile of the index.
SELECT
    *,
    quantile_cont(engagement_index, 0.25) OVER () AS low,
    quantile_cont(engagement_index, 0.75) OVER () AS high
FROM school_engagement_rankings
