-- Each source's size in words, and its target when weights of 3, 1, 2 share 150% of the corpus at up to two epochs.
-- If the sources that run dry first are taken as dry, the others share the rest.
-- The highest level that this gives is the true one.
WITH sizes AS (
    SELECT source, sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS source_size
    FROM documents
    GROUP BY source
),
weighted AS (
    SELECT *, CASE row_number() OVER (ORDER BY source NULLS LAST) % 3 WHEN 1 THEN 3 WHEN 2 THEN 1 ELSE 2 END AS weight
    FROM sizes
),
levels AS (
    SELECT *,
        (1.5::DOUBLE * sum(source_size) OVER () - 2 * (sum(source_size) OVER drier - source_size))
            / (sum(weight) OVER () - sum(weight) OVER drier + weight) AS level
    FROM weighted
    WINDOW drier AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT source, source_size, least(2 * source_size, weight * max(level) OVER ()) AS target
FROM levels
