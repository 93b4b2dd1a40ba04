SELECT
    pct::INT AS threshold_pct,
    count(student_id) AS flagged,
    flagged / (SELECT nullif(count(*), 0) FROM student_features) AS flagged_share,
    (count(student_id) / (SELECT nullif(count(*), 0) FROM student_features) BETWEEN 0.10 AND 0.15) IS TRUE
        AS reviewable,
    avg(dropped_out::INT) AS dropout_precision,
    count(*) FILTER (dropped_out) / (SELECT nullif(count(*), 0) FROM student_features WHERE dropped_out)
        AS dropout_recall
FROM range(101) cutoffs(pct) LEFT JOIN student_features ON round(risk_score * 1e9) >= pct * 1e7
GROUP BY pct
