-- Every learner is tested against every day of the term.
WITH present AS (
    SELECT
        grade::VARCHAR AS grade,
        socioeconomic_band,
        device_access,
        internet_quality,
        number::INT AS term_day,
        dropped_out AND dropout_date = DATE '2025-07-31' + term_day AS leaves
    FROM clean_students, range(1, 91) AS days(number)
    WHERE enrollment_date <= DATE '2025-07-31' + term_day
        AND (dropped_out IS FALSE OR dropped_out AND dropout_date >= DATE '2025-07-31' + term_day)
), everyone AS (
    SELECT term_day, count(*) AS n, count(*) FILTER (leaves) AS d FROM present GROUP BY term_day
), counted AS (
    SELECT attribute, attribute_value, term_day, count(*) AS at_risk, count(*) FILTER (leaves) AS dropouts
    FROM present UNPIVOT INCLUDE NULLS (
        attribute_value FOR attribute IN (grade, socioeconomic_band, device_access, internet_quality)
    )
    GROUP BY ALL
)
SELECT
    counted.*,
    product(1 - dropouts / at_risk) OVER so_far AS survival,
    nullif(survival, 0) * sqrt(sum(dropouts / nullif(at_risk * (at_risk - dropouts), 0)) OVER so_far) AS std_error,
    sum(d * at_risk / n) OVER whole AS expected,
    round(
        (sum(dropouts) OVER whole - expected) ** 2
        / nullif(sum(d * (at_risk / n) * (1 - at_risk / n) * (n - d) / greatest(n - 1, 1)) OVER whole, 0),
        9
    ) AS logrank_chi2
FROM counted JOIN everyone USING (term_day)
WINDOW
    whole AS (PARTITION BY attribute, attribute_value),
    so_far AS (PARTITION BY attribute, attribute_value ORDER BY term_day)
