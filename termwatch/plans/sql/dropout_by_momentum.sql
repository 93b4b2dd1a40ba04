SELECT 'declining' AS momentum, count(*) AS students, avg(dropped_out::INT) AS dropout_rate
FROM student_features WHERE engagement_momentum < 0
UNION ALL
SELECT 'improving', count(*), avg(dropped_out::INT)
FROM student_features WHERE engagement_momentum > 0
