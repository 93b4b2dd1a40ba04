WITH derived AS (
    SELECT DISTINCT
        record_no,
        event_id,
        day_number,
        (event_date - DATE '2025-07-31')::INT AS derived_day_number,
        if(isfinite(accuracy_rate), accuracy_rate, NULL) AS accuracy_rate,
        round(1000e0 * correct_answers / nullif(attempted_questions, 0)) / 1000 AS derived_accuracy
    FROM engagement_events
)
SELECT
    *,
    day_number IS DISTINCT FROM derived_day_number AS day_differs,
    coalesce(
        abs(accuracy_rate::DECIMAL(38, 12) - derived_accuracy::DECIMAL(38, 12)) > 0.0015,
        (accuracy_rate IS NULL) <> (derived_accuracy IS NULL)
    ) AS accuracy_differs
FROM derived
WHERE day_differs OR accuracy_differs
