WITH calendar AS (
    SELECT DATE '2025-08-01' + n::INT AS day, date_trunc('week', day)::DATE AS week_start FROM range(90) t(n)
), weeks AS (
    SELECT week_start, count(*) AS length, min(day) AS first_day, max(day) AS last_day FROM calendar GROUP BY week_start
), attended AS (
    SELECT student_id, week_start, count(DISTINCT day) AS days
    FROM clean_events JOIN calendar ON day = event_date GROUP BY ALL
)
SELECT
    region,
    w.week_start,
    count(*) AS students,
    count(this_week.days) AS active_students,
    coalesce(sum(this_week.days), 0) / count(*) / any_value(length) AS active_day_rate,
    count(*) FILTER (week_before.days IS NOT NULL AND this_week.days IS NULL) AS lapsed_students,
    count(*) FILTER (dropped_out AND dropout_date BETWEEN first_day AND last_day) AS new_dropouts
FROM (SELECT *, unnest((SELECT list(week_start) FROM weeks)) AS week_start FROM clean_students) s
JOIN weeks w ON w.week_start = s.week_start
LEFT JOIN clean_schools USING (school_id)
LEFT JOIN attended this_week ON this_week.student_id = s.student_id AND this_week.week_start = w.week_start
LEFT JOIN attended week_before ON week_before.student_id = s.student_id AND week_before.week_start = w.week_start - 7
GROUP BY region, w.week_start
