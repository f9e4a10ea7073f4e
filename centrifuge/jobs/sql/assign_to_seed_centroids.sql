-- Each valid embedding with its nearest of the first ten points and the squared distance.
WITH points AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS f, label FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND list_bool_and([x IS NOT NULL AND isfinite(x) FOR x IN embedding])
), seeds AS (
    SELECT CAST(row_number() OVER (ORDER BY vec_id) - 1 AS INTEGER) AS cluster_id, f AS c
    FROM points ORDER BY vec_id LIMIT 10
), dists AS (
    SELECT p.vec_id, p.f, s.cluster_id, s.c,
           list_sum([(p.f[i] - s.c[i]) * (p.f[i] - s.c[i]) FOR i IN range(1, 65)]) AS sq_distance
    FROM points p, seeds s
), assigned AS (
    SELECT DISTINCT ON (vec_id) vec_id, f, cluster_id, sq_distance FROM dists ORDER BY vec_id, sq_distance, cluster_id
)
SELECT vec_id, cluster_id, sq_distance FROM assigned
