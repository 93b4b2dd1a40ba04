WITH flags AS (
    SELECT
        internet_quality, device_access, socioeconomic_band, gender, dropped_out, (risk_score >= 0.62)::INT AS flagged
    FROM student_features
)
SELECT
    attribute,
    attribute_value,
    count(*) AS students,
    avg(flagged) AS flagged_rate,
    avg(flagged) / (SELECT nullif(avg(flagged), 0) FROM flags) AS flagged_ratio,
    avg(flagged) FILTER (dropped_out) AS dropout_recall,
    avg(flagged) FILTER (NOT dropped_out) AS false_alarm_rate
FROM flags
UNPIVOT INCLUDE NULLS (attribute_value FOR attribute IN (internet_quality, device_access, socioeconomic_band, gender))
GROUP BY attribute, attribute_value
