-- One pass from five seeds (the fifth repeats the first) with empty clusters refilled by the farthest points.
WITH points AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS f FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND list_bool_and([x IS NOT NULL AND isfinite(x) FOR x IN embedding])
), first4 AS (
    SELECT CAST(row_number() OVER (ORDER BY vec_id) - 1 AS INTEGER) AS cluster_id, f AS c FROM points ORDER BY vec_id LIMIT 4
), seeds AS (
    SELECT cluster_id, c FROM first4 UNION ALL SELECT 4, c FROM first4 WHERE cluster_id = 0
), assigned AS (
    SELECT DISTINCT ON (vec_id) vec_id, f, cluster_id, sq_distance FROM (
        SELECT p.vec_id, p.f, s.cluster_id,
               list_sum([(p.f[i] - s.c[i]) * (p.f[i] - s.c[i]) FOR i IN range(1, 65)]) AS sq_distance
        FROM points p, seeds s)
    ORDER BY vec_id, sq_distance, cluster_id
), empty AS (
    SELECT cluster_id, row_number() OVER (ORDER BY cluster_id) AS r FROM seeds
    WHERE cluster_id NOT IN (SELECT cluster_id FROM assigned)
), far AS (
    SELECT vec_id, row_number() OVER (ORDER BY sq_distance DESC, vec_id) AS r FROM assigned
), moves AS (
    SELECT far.vec_id, empty.cluster_id AS target FROM far JOIN empty ON far.r = empty.r
), moved AS (
    SELECT a.vec_id, a.f, coalesce(m.target, a.cluster_id) AS cluster_id FROM assigned a LEFT JOIN moves m ON a.vec_id = m.vec_id
), coords AS (
    SELECT cluster_id, r.i, count(*) AS size, avg(f[r.i]) AS m FROM moved, range(1, 65) AS r(i) GROUP BY cluster_id, r.i
), means AS (
    SELECT cluster_id, max(size) AS size, list(m ORDER BY i) AS centroid FROM coords GROUP BY cluster_id
)
SELECT s.cluster_id, CAST(coalesce(means.size, 0) AS BIGINT) AS size, coalesce(means.centroid, s.c) AS centroid,
       s.cluster_id IN (SELECT target FROM moves) AS relocated
FROM seeds s LEFT JOIN means ON s.cluster_id = means.cluster_id
