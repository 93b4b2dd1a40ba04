SELECT
    review_day,
    risk_band,
    previous_band,
    count(*) AS students,
    (sum(count(*)) OVER (PARTITION BY review_day, risk_band))::BIGINT AS band_size
FROM weekly_queue_backfill
GROUP BY review_day, risk_band, previous_band
