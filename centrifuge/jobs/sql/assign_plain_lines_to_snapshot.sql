-- Unlabelled points with their nearest centroid of the plain_lines run's latest complete snapshot.
WITH lines AS (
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
), model AS (
    SELECT list(centroid ORDER BY cluster_id) AS cents, list(cluster_id ORDER BY cluster_id) AS ids FROM snapshots
    WHERE run_id = (SELECT min(run_id) FROM fit_runs WHERE input_table = 'plain_lines' AND k = 10 AND dim = 3)
      AND iteration = (SELECT max(iteration) FROM snapshots s2 WHERE s2.complete
                       AND s2.run_id = (SELECT min(run_id) FROM fit_runs WHERE input_table = 'plain_lines' AND k = 10 AND dim = 3))
), points AS (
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
SELECT line_id, CAST(model.ids[list_position(d, list_min(d))] AS INTEGER) AS cluster_id, list_min(d) AS sq_distance
FROM (SELECT p.line_id, [list_sum([(p.features[i] - c[i]) * (p.features[i] - c[i]) FOR i IN range(1, 4)]) FOR c IN model.cents] AS d FROM points p, model), model
