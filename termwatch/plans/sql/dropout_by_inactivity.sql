WITH counted AS (
    SELECT today, quiet_days, count(*) AS at_risk, count(*) FILTER (leaves) AS leavers FROM enrolled_days GROUP BY ALL
), compared AS (
    SELECT *, sum(at_risk) OVER alike AS n, sum(leavers) OVER alike AS d
    FROM counted
    WINDOW alike AS (PARTITION BY today)
), bands AS (
    SELECT
        quiet_days,
        sum(at_risk)::BIGINT AS learner_days,
        sum(leavers)::BIGINT AS dropouts,
        dropouts / learner_days AS daily_risk,
        sum(d * at_risk / n) AS expected_dropouts,
        dropouts / nullif(expected_dropouts, 0) AS dropout_ratio,
        (dropouts - expected_dropouts) ** 2
            / nullif(sum(d * (at_risk / n) * (1 - at_risk / n) * (n - d) / greatest(n - 1, 1)), 0) AS logrank_chi2,
        logrank_chi2 > 3.841458821 AS differs
    FROM compared
    GROUP BY quiet_days
)
SELECT
    *,
    sum(learner_days) OVER from_here / sum(learner_days) OVER () AS flagged_day_share,
    sum(dropouts) OVER from_here / nullif(sum(dropouts) OVER (), 0) AS warned_dropout_share
FROM bands
WINDOW from_here AS (ORDER BY quiet_days DESC)
