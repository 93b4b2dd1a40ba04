WITH scenarios AS (
    SELECT school_id, left_out, (total - points) * 100 / (100 - weight) AS scenario_index
    FROM (
        SELECT
            school_id,
            total,
            unnest(['engagement', 'recency', 'assessment', 'retention', 'implementation']) AS left_out,
            unnest([engagement, recency, assessment, retention, implementation]) AS points,
            unnest([35, 15, 20, 20, 10]) AS weight
        FROM school_points WHERE total IS NOT NULL
    )
)
SELECT
    scenarios.*,
    rank() OVER (PARTITION BY left_out ORDER BY round(scenario_index, 9) DESC)::INT AS scenario_rank,
    school_rank AS base_rank,
    base_rank - scenario_rank AS rank_shift
FROM scenarios JOIN school_ranking USING (school_id)
