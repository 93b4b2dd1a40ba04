WITH favoured AS (
    SELECT relation, missing_key, candidate_key
    FROM orphan_key_matches
    WHERE supporting_rows > 0
    QUALIFY count(*) OVER (PARTITION BY relation, missing_key) = 1 AND supporting_rows > orphan_rows / 2
)
SELECT relation, missing_key, candidate_key AS repaired_key, orphan_rows
FROM referential_integrity LEFT JOIN favoured USING (relation, missing_key)
