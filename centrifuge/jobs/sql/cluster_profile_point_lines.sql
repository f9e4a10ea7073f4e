-- Per cluster of the landed-line fit: size, element-wise mean, min and max, distance spread.
WITH RECURSIVE points AS (
    SELECT line_id AS id, features AS x, label FROM (
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, value FROM point_lines
), split AS (
    SELECT *, string_split(value, ',') AS parts,
           length(regexp_replace(value, '^\s+|\s+$', '', 'g')) = 0 AS blank
    FROM lines
), fields AS (
    SELECT *, [regexp_replace(parts[i], '^\s+|\s+$', '', 'g') FOR i IN range(1, 5)] AS nums FROM split
    WHERE NOT blank AND len(parts) = 5
)
SELECT line_id, [CAST(t AS DOUBLE) FOR t IN nums] AS features, parts[5] AS label
FROM fields
WHERE list_bool_and([regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     AND isfinite(TRY_CAST(t AS DOUBLE)) FOR t IN nums])
)
), points_plus AS (
    SELECT x, CAST(NULL AS BIGINT) AS dummy FROM points
    UNION ALL
    SELECT CAST(NULL AS DOUBLE[]), j FROM range(1, 5) AS t(j)
), seeds AS (
    SELECT list(x ORDER BY id) AS cents FROM (SELECT * FROM points ORDER BY id LIMIT 4)
), fit(it, cents, total_shift, stop) AS (
    SELECT 0, cents, CAST(NULL AS DOUBLE), false FROM seeds
    UNION ALL
    SELECT it + 1, list(c ORDER BY cl), sum(shift), sum(shift) < 0.001 * 0.001 * 4 * 4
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
    SELECT * EXCLUDE (d), CAST(list_position(d, list_min(d)) - 1 AS INTEGER) AS cluster_id, list_min(d) AS sq_distance
    FROM (SELECT p.*, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 5)]) FOR c IN final.cents] AS d FROM points p, final)
), coords AS (
    SELECT cluster_id, r.i, avg(x[r.i]) AS mean, min(x[r.i]) AS lo, max(x[r.i]) AS hi FROM labelled, range(1, 5) AS r(i) GROUP BY cluster_id, r.i
)
SELECT c.cluster_id, s.size, c.mean, c.lo AS min, c.hi AS max, s.mean_sq_distance, s.max_sq_distance, sqrt(s.mean_sq_distance) AS rms_distance
FROM (SELECT cluster_id, list(mean ORDER BY i) AS mean, list(lo ORDER BY i) AS lo, list(hi ORDER BY i) AS hi FROM coords GROUP BY cluster_id) c
JOIN (SELECT cluster_id, count(*) AS size, avg(sq_distance) AS mean_sq_distance, max(sq_distance) AS max_sq_distance FROM labelled GROUP BY cluster_id) s
  ON c.cluster_id = s.cluster_id
