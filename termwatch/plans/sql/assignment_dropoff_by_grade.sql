SELECT grade, count(*) AS submitted, count(*) FILTER (retained = 0) AS not_retained, avg(1 - retained) AS dropoff_rate
FROM funnel_flags
WHERE submitted_assignment = 1
GROUP BY grade
