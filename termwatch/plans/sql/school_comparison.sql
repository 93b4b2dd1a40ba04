WITH indexed AS (
    SELECT school_id, school_name, engagement_index FROM school_engagement_rankings WHERE engagement_index IS NOT NULL
)
SELECT 'top' AS side, row_number() OVER (ORDER BY engagement_index DESC, school_id)::INT AS place, *
FROM indexed QUALIFY place <= 5
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY engagement_index, school_id)::INT AS place, *
FROM indexed QUALIFY place <= 5
