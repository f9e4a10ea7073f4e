-- For each snapshot after a complete one, every earlier id with its centroid, carried over when missing.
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
)
SELECT prev.run_id, prev.iteration + 1 AS iteration, prev.cluster_id,
       coalesce(cur.centroid, prev.centroid) AS centroid, cur.centroid IS NULL AS carried
FROM snapshots prev
JOIN (SELECT DISTINCT run_id, iteration FROM snapshots) present
  ON present.run_id = prev.run_id AND present.iteration = prev.iteration + 1
LEFT JOIN snapshots cur
  ON cur.run_id = prev.run_id AND cur.iteration = prev.iteration + 1 AND cur.cluster_id = prev.cluster_id
WHERE prev.complete
