-- Each run's latest complete snapshot as (id,[c1,...,cd]) lines, coordinates in shortest round-trip JVM notation.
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
), latest AS (
    SELECT s.run_id, s.cluster_id, s.centroid FROM snapshots s
    JOIN (SELECT run_id, max(iteration) AS iteration FROM snapshots WHERE complete GROUP BY run_id) b
      ON s.run_id = b.run_id AND s.iteration = b.iteration
), coords AS (
    SELECT run_id, cluster_id, generate_subscripts(centroid, 1) AS i, unnest(centroid) AS x FROM latest
), shortest AS (
    SELECT *, CAST(abs(x) AS VARCHAR) AS s FROM coords
), parts AS (
    SELECT *, split_part(s, 'e', 1) AS mantissa,
           CASE WHEN contains(s, 'e') THEN CAST(split_part(s, 'e', 2) AS INTEGER) ELSE 0 END AS e
    FROM shortest
), digits AS (
    SELECT *, split_part(mantissa, '.', 1) || split_part(mantissa, '.', 2) AS raw,
           length(split_part(mantissa, '.', 1)) + e AS pos0
    FROM parts
), trimmed AS (
    SELECT *, pos0 - (length(raw) - length(ltrim(raw, '0'))) AS pos,
           coalesce(nullif(rtrim(ltrim(raw, '0'), '0'), ''), '0') AS dg
    FROM digits
), texts AS (
    SELECT run_id, cluster_id, i,
           CASE WHEN x = 0 THEN '0.0'
                ELSE (CASE WHEN x < 0 THEN '-' ELSE '' END) ||
                     CASE WHEN abs(x) >= 0.001 AND abs(x) < 10000000 THEN
                          CASE WHEN pos <= 0 THEN '0.' || repeat('0', -pos) || dg
                               WHEN pos >= length(dg) THEN dg || repeat('0', pos - length(dg)) || '.0'
                               ELSE left(dg, pos) || '.' || substr(dg, pos + 1) END
                          ELSE left(dg, 1) || '.' || coalesce(nullif(substr(dg, 2), ''), '0') || 'E' || CAST(pos - 1 AS VARCHAR)
                     END
           END AS t
    FROM trimmed
)
SELECT run_id, cluster_id, '(' || cluster_id || ',[' || string_agg(t, ',' ORDER BY i) || '])' AS line
FROM texts GROUP BY run_id, cluster_id
