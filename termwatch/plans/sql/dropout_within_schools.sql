-- Every learner is tested against every day of the term, and compared with the schoolmates present on that day.
WITH present AS (
    SELECT
        school_id,
        grade::VARCHAR AS grade,
        socioeconomic_band,
        device_access,
        internet_quality,
        number::INT AS term_day,
        dropped_out AND dropout_date = DATE '2025-07-31' + term_day AS leaves,
        count(*) OVER schoolmates AS n,
        count(*) FILTER (leaves) OVER schoolmates AS d
    FROM clean_students, range(1, 91) AS days(number)
    WHERE enrollment_date <= DATE '2025-07-31' + term_day
        AND (dropped_out IS FALSE OR dropped_out AND dropout_date >= DATE '2025-07-31' + term_day)
    WINDOW schoolmates AS (PARTITION BY school_id, number)
), counted AS (
    SELECT attribute, attribute_value, n, d, count(*) / n AS share, count(*) FILTER (leaves) AS leavers
    FROM present UNPIVOT INCLUDE NULLS (
        attribute_value FOR attribute IN (grade, socioeconomic_band, device_access, internet_quality)
    )
    GROUP BY attribute, attribute_value, school_id, term_day, n, d
)
SELECT
    attribute,
    attribute_value,
    sum(leavers)::BIGINT AS dropouts,
    sum(d * share) AS expected_dropouts,
    dropouts / nullif(expected_dropouts, 0) AS dropout_ratio,
    (dropouts - expected_dropouts) ** 2
        / nullif(sum(d * share * (1 - share) * (n - d) / greatest(n - 1, 1)), 0) AS logrank_chi2,
    logrank_chi2 > 3.841458821 AS differs
FROM counted
GROUP BY attribute, attribute_value
