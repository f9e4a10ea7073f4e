-- Mean population variance of the 64 coordinates and 1e-4 times it.
WITH points AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS f, label FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND list_bool_and([x IS NOT NULL AND isfinite(x) FOR x IN embedding])
), v AS (SELECT unnest(range(1, 65)) AS i FROM (SELECT 1)), vars AS (
    SELECT i, var_pop(p.f[i]) AS var FROM points p, v GROUP BY i
)
SELECT avg(var) AS mean_variance, 1e-4 * avg(var) AS threshold FROM vars
