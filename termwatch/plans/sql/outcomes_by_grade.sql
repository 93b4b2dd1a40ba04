SELECT grade, count(*) AS students, avg(dropped_out::INT) AS dropout_rate, avg(engagement_rate) AS avg_engagement_rate
FROM student_features
GROUP BY grade
