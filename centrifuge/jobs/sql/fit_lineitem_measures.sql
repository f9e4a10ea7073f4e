-- Five-cluster fit of order-line measures as one recursive query.
WITH RECURSIVE points AS (
    SELECT l_orderkey, l_linenumber, [l_quantity, l_extendedprice, l_discount, l_tax] AS x FROM lineitem
    WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL
      AND isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount) AND isfinite(l_tax)
), points_plus AS (
    SELECT x, CAST(NULL AS BIGINT) AS dummy FROM points
    UNION ALL
    SELECT CAST(NULL AS DOUBLE[]), j FROM range(1, 6) AS t(j)
), seeds AS (
    SELECT list(x ORDER BY l_orderkey, l_linenumber, x[1], x[2], x[3], x[4]) AS cents FROM (SELECT * FROM points ORDER BY l_orderkey, l_linenumber, x[1], x[2], x[3], x[4] LIMIT 5)
), fit(it, cents, total_shift, stop) AS (
    SELECT 0, cents, CAST(NULL AS DOUBLE), false FROM seeds
    UNION ALL
    SELECT it + 1, list(c ORDER BY cl), sum(shift), sum(shift) < 0.001 * 0.001 * 5 * 4
    FROM (
        SELECT it, cl, c, list_sum([(c[i] - old[i]) * (c[i] - old[i]) FOR i IN range(1, 5)]) AS shift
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
                               [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 5)]) FOR c IN f.cents] AS d
                        FROM fit f, points_plus p
                        WHERE NOT f.stop AND f.it < 30
                    )
                ) a, range(1, 5) AS r(i)
                GROUP BY cl, r.i
            )
            GROUP BY cl
        )
    )
    GROUP BY it
), final AS (
    SELECT it AS iterations, cents, stop AS converged FROM fit ORDER BY it DESC LIMIT 1
), labelled AS (
    SELECT p.x, list_position(d, list_min(d)) AS cl, list_min(d) AS sq_distance
    FROM (SELECT p.x, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 5)]) FOR c IN final.cents] AS d FROM points p, final) p
)
SELECT CAST(j - 1 AS INTEGER) AS cluster_id, final.cents[j] AS centroid,
       (SELECT count(*) FROM labelled WHERE cl = j) AS size,
       CAST(final.iterations AS INTEGER) AS iterations, final.converged
FROM final, range(1, 6) AS t(j)
