-- One assign-and-update pass from the first ten points: sizes, new centroids and movements.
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
), coords AS (
    SELECT cluster_id, r.i, count(*) AS size, avg(f[r.i]) AS m FROM assigned, range(1, 65) AS r(i) GROUP BY cluster_id, r.i
), means AS (
    SELECT cluster_id, max(size) AS size, list(m ORDER BY i) AS centroid FROM coords GROUP BY cluster_id
), step AS (
    SELECT s.cluster_id, coalesce(m.size, 0) AS size, coalesce(m.centroid, s.c) AS centroid, s.c AS seed FROM seeds s LEFT JOIN means m USING (cluster_id)
), shifted AS (
    SELECT cluster_id, size, centroid, list_sum([(centroid[i] - seed[i]) * (centroid[i] - seed[i]) FOR i IN range(1, 65)]) AS sq_shift FROM step
)
SELECT cluster_id, CAST(size AS BIGINT) AS size, centroid, sq_shift, sum(sq_shift) OVER () AS total_shift,
       sum(sq_shift) OVER () < 1e-6 * 10 * 64 AS converged FROM shifted
