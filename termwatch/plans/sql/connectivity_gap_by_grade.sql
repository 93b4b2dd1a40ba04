SELECT
    grade,
    count(*) FILTER (internet_quality = 'Poor') AS poor_students,
    count(*) FILTER (internet_quality = 'Good') AS good_students,
    avg(dropped_out::INT) FILTER (internet_quality = 'Poor') AS poor_dropout_rate,
    avg(dropped_out::INT) FILTER (internet_quality = 'Good') AS good_dropout_rate,
    poor_dropout_rate - good_dropout_rate AS dropout_gap
FROM clean_students
GROUP BY grade
