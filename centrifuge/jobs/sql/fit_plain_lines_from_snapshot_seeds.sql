-- Ten-cluster fit of the unlabelled points from a stored iteration-0 snapshot.
WITH RECURSIVE points AS (
    SELECT line_id AS id, features AS x FROM (
WITH lines AS (
    SELECT line_id, string_split(value, ' ') AS parts FROM plain_lines
    WHERE length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0
)
SELECT line_id, [CAST(t AS DOUBLE) FOR t IN parts] AS features
FROM lines
WHERE len(parts) = 3
  AND list_bool_and([regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     AND isfinite(TRY_CAST(t AS DOUBLE)) FOR t IN parts])
)
), points_plus AS (
    SELECT x, CAST(NULL AS BIGINT) AS dummy FROM points
    UNION ALL
    SELECT CAST(NULL AS DOUBLE[]), j FROM range(1, 11) AS t(j)
), lines AS (
    SELECT run_id, iteration, regexp_replace(value, '\s+$', '') AS v FROM centroid_files
    WHERE length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0
), fields AS (
    SELECT run_id, iteration, string_split(v, chr(9)) AS parts FROM lines
), parsed AS (
    SELECT DISTINCT run_id, iteration, CAST(parts[1] AS INTEGER) AS cluster_id,
           [TRY_CAST(x AS DOUBLE) FOR x IN string_split(parts[2], ',')] AS centroid
    FROM fields WHERE len(parts) = 2 AND regexp_matches(parts[1], '^[+-]?[0-9]+$')
), single AS (
    SELECT run_id, iteration, cluster_id, any_value(centroid) AS centroid FROM parsed
    GROUP BY run_id, iteration, cluster_id HAVING count(*) = 1
), flags AS (
    SELECT s.run_id, s.iteration,
           coalesce(r.k IS NOT NULL AND count(*) = r.k AND min(cluster_id) = 0 AND max(cluster_id) = r.k - 1
                    AND bool_and(list_bool_and([x IS NOT NULL AND isfinite(x) FOR x IN centroid]))
                    AND CASE WHEN r.dim IS NULL THEN min(len(centroid)) = max(len(centroid))
                             ELSE min(len(centroid)) = r.dim AND max(len(centroid)) = r.dim END, false) AS complete
    FROM single s LEFT JOIN fit_runs r ON s.run_id = r.run_id
    GROUP BY s.run_id, s.iteration, r.k, r.dim
), snapshots AS (
    SELECT s.run_id, s.iteration, s.cluster_id, s.centroid, CAST(len(s.centroid) AS INTEGER) AS dim, f.complete
    FROM single s JOIN flags f ON s.run_id = f.run_id AND s.iteration = f.iteration
), seeds AS (
    SELECT list(centroid ORDER BY cluster_id) AS cents FROM snapshots
    WHERE iteration = 0 AND run_id = (SELECT min(run_id) FROM fit_runs WHERE input_table = 'plain_lines' AND k = 10 AND dim = 3)
), fit(it, cents, total_shift, stop) AS (
    SELECT 0, cents, CAST(NULL AS DOUBLE), false FROM seeds
    UNION ALL
    SELECT it + 1, list(c ORDER BY cl), sum(shift), sum(shift) < 0.001 * 0.001 * 10 * 3
    FROM (
        SELECT it, cl, c, list_sum([(c[i] - old[i]) * (c[i] - old[i]) FOR i IN range(1, 4)]) AS shift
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
                               [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 4)]) FOR c IN f.cents] AS d
                        FROM fit f, points_plus p
                        WHERE NOT f.stop AND f.it < 30
                    )
                ) a, range(1, 4) AS r(i)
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
    FROM (SELECT p.x, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 4)]) FOR c IN final.cents] AS d FROM points p, final) p
)
SELECT CAST(j - 1 AS INTEGER) AS cluster_id, final.cents[j] AS centroid,
       (SELECT count(*) FROM labelled WHERE cl = j) AS size,
       CAST(final.iterations AS INTEGER) AS iterations, final.converged
FROM final, range(1, 11) AS t(j)
