-- Majority species, members and purity of each cluster of the notebook fit.
WITH RECURSIVE points AS (
    SELECT *, row_number() OVER (ORDER BY id) AS rn FROM (SELECT DISTINCT ON (specimen_id) specimen_id AS id, [outer_len, outer_wid, inner_len, inner_wid]::DOUBLE[] AS x,
           species AS label, measured_at
    FROM specimens
    WHERE outer_len IS NOT NULL AND outer_wid IS NOT NULL AND inner_len IS NOT NULL AND inner_wid IS NOT NULL)
), thr AS (
    SELECT 0.0001 * avg(v) AS t FROM (SELECT var_pop(x[r.i]) AS v FROM points, range(1, 5) AS r(i) GROUP BY r.i)
), seeds AS (
    SELECT list(x ORDER BY id) AS cents FROM (SELECT * FROM points ORDER BY id LIMIT 4)
), fit(it, cents, labels, total_shift, changed, stop) AS (
    SELECT 0, cents, CAST(NULL AS BIGINT[]), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), false FROM seeds
    UNION ALL
    (WITH cur AS (
        SELECT it, cents, labels FROM fit WHERE NOT stop AND it < 100
    ), a AS (
        SELECT q.rn, q.id, q.x, list_position(q.d, list_min(q.d)) AS cl, list_min(q.d) AS dist, q.prev
        FROM (SELECT p.rn, p.id, p.x, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 5)]) FOR c IN cur.cents] AS d, cur.labels[p.rn] AS prev
              FROM points p, cur) q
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
        SELECT cl, r.i, avg(x[r.i]) AS m FROM moved, range(1, 5) AS r(i) GROUP BY cl, r.i
    ), means AS (
        SELECT cl, list(m ORDER BY i) AS c FROM coords GROUP BY cl
    ), newc AS (
        SELECT j.cl, coalesce(means.c, cur.cents[j.cl]) AS c, cur.cents[j.cl] AS old
        FROM cur CROSS JOIN range(1, 5) AS j(cl) LEFT JOIN means ON means.cl = j.cl
    ), stats AS (
        SELECT sum(list_sum([(c[i] - old[i]) * (c[i] - old[i]) FOR i IN range(1, 5)])) AS shift FROM newc
    ), ch AS (
        SELECT count(*) FILTER (WHERE prev IS NULL OR prev <> cl) AS changed FROM a
    )
    SELECT cur.it + 1, (SELECT list(c ORDER BY cl) FROM newc), (SELECT list(cl ORDER BY rn) FROM a),
           stats.shift, ch.changed, stats.shift <= thr.t OR (cur.it + 1 > 1 AND ch.changed = 0)
    FROM cur, stats, ch, thr)
), final AS (
    SELECT it AS iterations, cents, stop AS converged FROM fit ORDER BY it DESC LIMIT 1
), labelled AS (
    SELECT * EXCLUDE (d), CAST(list_position(d, list_min(d)) - 1 AS INTEGER) AS cluster_id, list_min(d) AS sq_distance
    FROM (SELECT p.*, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 5)]) FOR c IN final.cents] AS d FROM points p, final)
), tab AS (
    SELECT cluster_id, lower(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS species, count(*) AS n FROM labelled WHERE label IS NOT NULL GROUP BY cluster_id, lower(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
), best AS (
    SELECT cluster_id, species, n, sum(n) OVER (PARTITION BY cluster_id) AS members,
           row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, species) AS r FROM tab
)
SELECT cluster_id, species AS majority_species, CAST(members AS BIGINT) AS members, n / members AS purity,
       sum(n) OVER () / sum(members) OVER () AS overall_purity
FROM best WHERE r = 1
