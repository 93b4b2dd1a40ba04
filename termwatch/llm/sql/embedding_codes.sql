-- Product quantisation of vectors of one dimension, comparing every part with every entry.
WITH RECURSIVE points AS (
    SELECT vec_id, label, len(embedding) // 16 AS width, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
pieces AS (
    SELECT vec_id, label, part, point[part * width + 1 : (part + 1) * width] AS piece
    FROM points, range(16) AS parts(part)
),
seeds AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS number, piece AS entry
    FROM pieces
    QUALIFY number < 64
),
codebooks AS (
    SELECT 0 AS pass, part, number, entry FROM seeds
    UNION ALL
    SELECT
        pass + 1,
        part,
        number,
        [
            coalesce(floor(list_sum([m[i] FOR m IN members]) / len(members))::BIGINT, entry[i])
            FOR i IN range(1, len(entry) + 1)
        ]
    FROM (
        SELECT pass, part, number, entry, list(piece) FILTER (place = 1) AS members
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY vec_id, part
                ORDER BY list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(piece, entry)]), number
            ) AS place
            FROM codebooks JOIN pieces USING (part)
            WHERE pass < 2
        )
        GROUP BY ALL
    )
),
assigned AS (
    SELECT *, list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(piece, entry)]) AS distance
    FROM codebooks JOIN pieces USING (part)
    WHERE pass = 2
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, number) = 1
)
SELECT
    vec_id,
    string_agg(printf('%02x', number), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (
        SELECT sha256(string_agg(array_to_string(entry, ','), ',' ORDER BY part, number)) FROM codebooks WHERE pass = 2
    ) AS codebooks_sha256
FROM assigned
GROUP BY vec_id, label
