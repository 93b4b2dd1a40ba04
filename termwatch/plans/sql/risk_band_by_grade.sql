SELECT grade, risk_band, count(*) AS students
FROM at_risk_queue
GROUP BY grade, risk_band
