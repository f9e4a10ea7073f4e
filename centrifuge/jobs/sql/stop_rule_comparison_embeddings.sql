-- Absolute and variance-rule embedding fits side by side, with the points they label differently.
WITH RECURSIVE v_points AS (
    SELECT *, row_number() OVER (ORDER BY id) AS rn FROM (SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS x FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND list_bool_and([v IS NOT NULL AND isfinite(v) FOR v IN embedding]))
), v_thr AS (
    SELECT 0.0001 * avg(v) AS t FROM (SELECT var_pop(x[r.i]) AS v FROM v_points, range(1, 65) AS r(i) GROUP BY r.i)
), v_seeds AS (
    SELECT list(x ORDER BY id) AS cents FROM (SELECT * FROM v_points ORDER BY id LIMIT 4)
), v_fit(it, cents, labels, total_shift, changed, stop) AS (
    SELECT 0, cents, CAST(NULL AS BIGINT[]), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), false FROM v_seeds
    UNION ALL
    (WITH cur AS (
        SELECT it, cents, labels FROM v_fit WHERE NOT stop AND it < 100
    ), a AS (
        SELECT q.rn, q.id, q.x, list_position(q.d, list_min(q.d)) AS cl, list_min(q.d) AS dist, q.prev
        FROM (SELECT p.rn, p.id, p.x, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 65)]) FOR c IN cur.cents] AS d, cur.labels[p.rn] AS prev
              FROM v_points p, cur) q
    ), counts AS (
        SELECT j.cl, count(a.rn) AS n FROM range(1, 5) AS j(cl) LEFT JOIN a ON a.cl = j.cl GROUP BY j.cl
    ), empty AS (
        SELECT cl, row_number() OVER (ORDER BY cl) AS r FROM counts WHERE n = 0
    ), far AS (
        SELECT rn, row_number() OVER (ORDER BY dist DESC, id) AS r FROM a
    ), moves AS (
        SELECT far.rn, empty.cl AS target FROM far JOIN empty ON far.r = empty.r
    ), moved AS (
        SELECT a.rn, a.x, coalesce(m.target, a.cl) AS cl FROM a LEFT JOIN moves m ON a.rn = m.rn
    ), coords AS (
        SELECT cl, r.i, avg(x[r.i]) AS m FROM moved, range(1, 65) AS r(i) GROUP BY cl, r.i
    ), means AS (
        SELECT cl, list(m ORDER BY i) AS c FROM coords GROUP BY cl
    ), newc AS (
        SELECT j.cl, coalesce(means.c, cur.cents[j.cl]) AS c, cur.cents[j.cl] AS old
        FROM cur CROSS JOIN range(1, 5) AS j(cl) LEFT JOIN means ON means.cl = j.cl
    ), stats AS (
        SELECT sum(list_sum([(c[i] - old[i]) * (c[i] - old[i]) FOR i IN range(1, 65)])) AS shift FROM newc
    ), ch AS (
        SELECT count(*) FILTER (WHERE prev IS NULL OR prev <> cl) AS changed FROM a
    )
    SELECT cur.it + 1, (SELECT list(c ORDER BY cl) FROM newc), (SELECT list(cl ORDER BY rn) FROM a),
           stats.shift, ch.changed, stats.shift <= v_thr.t OR (cur.it + 1 > 1 AND ch.changed = 0)
    FROM cur, stats, ch, v_thr)
), v_final AS (
    SELECT it AS iterations, cents, stop AS converged FROM v_fit ORDER BY it DESC LIMIT 1
), v_labelled AS (
    SELECT * EXCLUDE (d), CAST(list_position(d, list_min(d)) - 1 AS INTEGER) AS cluster_id, list_min(d) AS sq_distance
    FROM (SELECT p.*, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 65)]) FOR c IN v_final.cents] AS d FROM v_points p, v_final)
), points AS (
    SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS x FROM embeddings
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
, moved AS (
    SELECT count(*) AS moved FROM labelled a JOIN v_labelled b ON a.id = b.id WHERE a.cluster_id <> b.cluster_id
)
SELECT 'absolute' AS rule, CAST(final.iterations AS INTEGER) AS iterations, final.converged,
       (SELECT sum(sq_distance) FROM labelled) AS wcss, moved.moved FROM final, moved
UNION ALL
SELECT 'variance', CAST(v_final.iterations AS INTEGER), v_final.converged, (SELECT sum(sq_distance) FROM v_labelled), moved.moved
FROM v_final, moved
