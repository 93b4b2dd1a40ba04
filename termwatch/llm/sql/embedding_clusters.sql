-- Lloyd's iteration, comparing every vector with every centroid.
WITH RECURSIVE points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
seeds AS (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster, point AS centroid
    FROM points
    QUALIFY cluster < 40
),
centroids AS (
    SELECT 0 AS pass, cluster, centroid FROM seeds
    UNION ALL
    SELECT
        pass + 1,
        cluster,
        [coalesce(floor(list_sum([m[i] FOR m IN members]) / len(members))::BIGINT, centroid[i]) FOR i IN range(1, 65)]
    FROM (
        SELECT pass, cluster, centroid, list(point) FILTER (place = 1) AS members
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY vec_id
                ORDER BY list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centroid)]), cluster
            ) AS place
            FROM centroids, points
            WHERE pass < 5
        )
        GROUP BY ALL
    )
),
assigned AS (
    SELECT *, list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centroid)])::BIGINT AS distance
    FROM centroids, points
    WHERE pass = 5
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT
    vec_id,
    cluster,
    distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
