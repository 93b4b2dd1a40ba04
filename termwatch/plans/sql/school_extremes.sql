SELECT side || '_school' AS extreme, school_name, engagement_index
FROM (SELECT unnest(['top', 'bottom']) AS side, 1 AS place) LEFT JOIN school_comparison USING (side, place)
