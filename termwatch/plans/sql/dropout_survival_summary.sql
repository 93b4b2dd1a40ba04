WITH ends AS (
    SELECT
        *,
        sum(at_risk) OVER whole AS learner_days,
        sum(dropouts) OVER whole AS all_dropouts,
        min(term_day) FILTER (round(1 - survival, 9) >= 0.1) OVER whole AS alert_day,
        if(survival = 1, 0, 1.959963984540054 * std_error / (-survival * ln(nullif(survival, 0)))) AS width
    FROM survival_days
    WINDOW whole AS (PARTITION BY attribute, attribute_value)
    QUALIFY term_day = max(term_day) OVER whole
)
SELECT
    attribute,
    attribute_value,
    learner_days::BIGINT AS learner_days,
    all_dropouts::BIGINT AS dropouts,
    expected AS expected_dropouts,
    all_dropouts / nullif(expected, 0) AS dropout_ratio,
    survival,
    survival ** exp(width) AS survival_low,
    survival ** exp(-width) AS survival_high,
    alert_day,
    logrank_chi2,
    logrank_chi2 > 3.841458821 AS differs
FROM ends
