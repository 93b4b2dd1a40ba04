SELECT 'poor_internet' AS connectivity, count(*) AS students, avg(dropped_out::INT) AS dropout_rate
FROM clean_students WHERE internet_quality = 'Poor'
UNION ALL
SELECT 'good_internet', count(*), avg(dropped_out::INT)
FROM clean_students WHERE internet_quality = 'Good'
