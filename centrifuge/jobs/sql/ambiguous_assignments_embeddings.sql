-- Embeddings within 1e-3 in squared distance of their two closest final centroids.
WITH RECURSIVE points AS (
    SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS x, label FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND list_bool_and([v IS NOT NULL AND isfinite(v) FOR v IN embedding])
), points_plus AS (
    SELECT x, CAST(NULL AS BIGINT) AS dummy FROM points
    UNION ALL
    SELECT CAST(NULL AS DOUBLE[]), j FROM range(1, 5) AS t(j)
), seeds AS (
    SELECT list(x ORDER BY id) AS cents FROM (SELECT * FROM points ORDER BY id LIMIT 4)
), fit(it, cents, total_shift, stop) AS (
    SELECT 0, cents, CAST(NULL AS DOUBLE), false FROM seeds
    UNION ALL
    SELECT it + 1, list(c ORDER BY cl), sum(shift), sum(shift) < 0.001 * 0.001 * 4 * 64
    FROM (
        SELECT it, cl, c, list_sum([(c[i] - old[i]) * (c[i] - old[i]) FOR i IN range(1, 65)]) AS shift
        FROM (
            SELECT any_value(it) AS it, cl, any_value(old) AS old,
                   CASE WHEN max(n) = 0 THEN any_value(old) ELSE list(m ORDER BY i) END AS c
            FROM (
                SELECT any_value(it) AS it, cl, r.i, avg(x[r.i]) AS m, count(x) AS n, any_value(cents[cl]) AS old
                FROM (
                    SELECT it, cents, x,
                           CASE WHEN x IS NULL THEN dummy ELSE list_position(d, list_min(d)) END AS cl
                    FROM (
                        SELECT f.it, f.cents, p.x, p.dummy,
                               [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 65)]) FOR c IN f.cents] AS d
                        FROM fit f, points_plus p
                        WHERE NOT f.stop AND f.it < 30
                    )
                ) a, range(1, 65) AS r(i)
                GROUP BY cl, r.i
            )
            GROUP BY cl
        )
    )
    GROUP BY it
), final AS (
    SELECT it AS iterations, cents, stop AS converged FROM fit ORDER BY it DESC LIMIT 1
), labelled AS (
    SELECT * EXCLUDE (d), CAST(list_position(d, list_min(d)) - 1 AS INTEGER) AS cluster_id, list_min(d) AS sq_distance
    FROM (SELECT p.*, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 65)]) FOR c IN final.cents] AS d FROM points p, final)
)
SELECT vec_id, CAST(s[1].i - 1 AS INTEGER) AS best_id, CAST(s[2].i - 1 AS INTEGER) AS second_id,
       s[1].d AS best, s[2].d AS second, s[2].d - s[1].d AS gap
FROM (SELECT p.id AS vec_id, list_sort([{'d': list_sum([(p.x[i] - final.cents[j][i]) * (p.x[i] - final.cents[j][i]) FOR i IN range(1, 65)]), 'i': j} FOR j IN range(1, 5)]) AS s
      FROM points p, final)
WHERE s[2].d - s[1].d < 1e-3
