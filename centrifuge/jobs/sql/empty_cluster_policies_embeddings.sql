-- A fit whose fifth seed repeats the first, under the keep, drop and relocate policies.
WITH RECURSIVE keep_points AS (
    SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS x FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND list_bool_and([v IS NOT NULL AND isfinite(v) FOR v IN embedding])
), keep_seeds AS (
    SELECT [0, 1, 2, 3, 4] AS ids, list(x ORDER BY id) || [list(x ORDER BY id)[1]] AS cents
    FROM (SELECT * FROM keep_points ORDER BY id LIMIT 4)
), keep_fit(it, ids, cents, stop) AS (
    SELECT 0, ids, cents, false FROM keep_seeds
    UNION ALL
    (WITH cur AS (
        SELECT it, ids, cents FROM keep_fit WHERE NOT stop AND it < 30
    ), a AS (
        SELECT q.id, q.x, list_position(q.d, list_min(q.d)) AS pos, list_min(q.d) AS dist
        FROM (SELECT p.id, p.x, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 65)]) FOR c IN cur.cents] AS d FROM keep_points p, cur) q
    ), coords AS (
        SELECT pos, r.i, avg(x[r.i]) AS m FROM a, range(1, 65) AS r(i) GROUP BY pos, r.i
    ), means AS (
        SELECT pos, list(m ORDER BY i) AS c FROM coords GROUP BY pos
    ), newc AS (
        SELECT j.pos, cur.ids[j.pos] AS id, coalesce(means.c, cur.cents[j.pos]) AS c, cur.cents[j.pos] AS old
        FROM cur CROSS JOIN range(1, len(cur.ids) + 1) AS j(pos) LEFT JOIN means ON means.pos = j.pos
    ), stats AS (
        SELECT sum(list_sum([(c[i] - old[i]) * (c[i] - old[i]) FOR i IN range(1, 65)])) AS shift FROM newc
    )
    SELECT cur.it + 1, (SELECT list(id ORDER BY pos) FROM newc), (SELECT list(c ORDER BY pos) FROM newc),
           stats.shift < 0.001 * 0.001 * 5 * 64
    FROM cur, stats)
), keep_final AS (
    SELECT it AS iterations, ids, cents, stop AS converged FROM keep_fit ORDER BY it DESC LIMIT 1
), keep_wcss AS (
    SELECT sum(list_min([list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 65)]) FOR c IN keep_final.cents])) AS w FROM keep_points p, keep_final
),
drop_points AS (
    SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS x FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND list_bool_and([v IS NOT NULL AND isfinite(v) FOR v IN embedding])
), drop_seeds AS (
    SELECT [0, 1, 2, 3, 4] AS ids, list(x ORDER BY id) || [list(x ORDER BY id)[1]] AS cents
    FROM (SELECT * FROM drop_points ORDER BY id LIMIT 4)
), drop_fit(it, ids, cents, stop) AS (
    SELECT 0, ids, cents, false FROM drop_seeds
    UNION ALL
    (WITH cur AS (
        SELECT it, ids, cents FROM drop_fit WHERE NOT stop AND it < 30
    ), a AS (
        SELECT q.id, q.x, list_position(q.d, list_min(q.d)) AS pos, list_min(q.d) AS dist
        FROM (SELECT p.id, p.x, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 65)]) FOR c IN cur.cents] AS d FROM drop_points p, cur) q
    ), coords AS (
        SELECT pos, r.i, avg(x[r.i]) AS m FROM a, range(1, 65) AS r(i) GROUP BY pos, r.i
    ), means AS (
        SELECT pos, list(m ORDER BY i) AS c FROM coords GROUP BY pos
    ), newc AS (
        SELECT means.pos, cur.ids[means.pos] AS id, means.c, cur.cents[means.pos] AS old FROM cur, means
    ), stats AS (
        SELECT sum(list_sum([(c[i] - old[i]) * (c[i] - old[i]) FOR i IN range(1, 65)])) AS shift FROM newc
    )
    SELECT cur.it + 1, (SELECT list(id ORDER BY pos) FROM newc), (SELECT list(c ORDER BY pos) FROM newc),
           stats.shift < 0.001 * 0.001 * 5 * 64
    FROM cur, stats)
), drop_final AS (
    SELECT it AS iterations, ids, cents, stop AS converged FROM drop_fit ORDER BY it DESC LIMIT 1
), drop_wcss AS (
    SELECT sum(list_min([list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 65)]) FOR c IN drop_final.cents])) AS w FROM drop_points p, drop_final
),
relocate_points AS (
    SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS x FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64
      AND list_bool_and([v IS NOT NULL AND isfinite(v) FOR v IN embedding])
), relocate_seeds AS (
    SELECT [0, 1, 2, 3, 4] AS ids, list(x ORDER BY id) || [list(x ORDER BY id)[1]] AS cents
    FROM (SELECT * FROM relocate_points ORDER BY id LIMIT 4)
), relocate_fit(it, ids, cents, stop) AS (
    SELECT 0, ids, cents, false FROM relocate_seeds
    UNION ALL
    (WITH cur AS (
        SELECT it, ids, cents FROM relocate_fit WHERE NOT stop AND it < 30
    ), a AS (
        SELECT q.id, q.x, list_position(q.d, list_min(q.d)) AS pos, list_min(q.d) AS dist
        FROM (SELECT p.id, p.x, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 65)]) FOR c IN cur.cents] AS d FROM relocate_points p, cur) q
    ), counts AS (
        SELECT j.pos, count(a.id) AS n FROM cur CROSS JOIN range(1, len(cur.ids) + 1) AS j(pos)
        LEFT JOIN a ON a.pos = j.pos GROUP BY j.pos
    ), empty AS (
        SELECT pos, row_number() OVER (ORDER BY pos) AS r FROM counts WHERE n = 0
    ), far AS (
        SELECT id, row_number() OVER (ORDER BY dist DESC, id) AS r FROM a
    ), moves AS (
        SELECT far.id, empty.pos AS target FROM far JOIN empty ON far.r = empty.r
    ), moved AS (
        SELECT a.id, a.x, coalesce(m.target, a.pos) AS pos FROM a LEFT JOIN moves m ON a.id = m.id
    ), coords AS (
        SELECT pos, r.i, avg(x[r.i]) AS m FROM moved, range(1, 65) AS r(i) GROUP BY pos, r.i
    ), means AS (
        SELECT pos, list(m ORDER BY i) AS c FROM coords GROUP BY pos
    ), newc AS (
        SELECT j.pos, cur.ids[j.pos] AS id, coalesce(means.c, cur.cents[j.pos]) AS c, cur.cents[j.pos] AS old
        FROM cur CROSS JOIN range(1, len(cur.ids) + 1) AS j(pos) LEFT JOIN means ON means.pos = j.pos
    ), stats AS (
        SELECT sum(list_sum([(c[i] - old[i]) * (c[i] - old[i]) FOR i IN range(1, 65)])) AS shift FROM newc
    )
    SELECT cur.it + 1, (SELECT list(id ORDER BY pos) FROM newc), (SELECT list(c ORDER BY pos) FROM newc),
           stats.shift < 0.001 * 0.001 * 5 * 64
    FROM cur, stats)
), relocate_final AS (
    SELECT it AS iterations, ids, cents, stop AS converged FROM relocate_fit ORDER BY it DESC LIMIT 1
), relocate_wcss AS (
    SELECT sum(list_min([list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 65)]) FOR c IN relocate_final.cents])) AS w FROM relocate_points p, relocate_final
)
SELECT 'keep' AS policy, CAST(len(keep_final.ids) AS INTEGER) AS clusters, CAST(keep_final.iterations AS INTEGER) AS iterations,
       keep_final.converged, keep_wcss.w AS wcss FROM keep_final, keep_wcss
UNION ALL
SELECT 'drop' AS policy, CAST(len(drop_final.ids) AS INTEGER) AS clusters, CAST(drop_final.iterations AS INTEGER) AS iterations,
       drop_final.converged, drop_wcss.w AS wcss FROM drop_final, drop_wcss
UNION ALL
SELECT 'relocate' AS policy, CAST(len(relocate_final.ids) AS INTEGER) AS clusters, CAST(relocate_final.iterations AS INTEGER) AS iterations,
       relocate_final.converged, relocate_wcss.w AS wcss FROM relocate_final, relocate_wcss
