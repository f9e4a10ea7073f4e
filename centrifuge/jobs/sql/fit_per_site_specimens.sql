-- A separate three-cluster fit per site (absolute rule, cap 30), all sites in one recursive query.
WITH RECURSIVE points AS (
    SELECT DISTINCT ON (specimen_id) specimen_id AS id, site, [outer_len, outer_wid, inner_len, inner_wid]::DOUBLE[] AS x
    FROM specimens
    WHERE outer_len IS NOT NULL AND outer_wid IS NOT NULL AND inner_len IS NOT NULL AND inner_wid IS NOT NULL
), eligible AS (
    SELECT site FROM points GROUP BY site HAVING count(*) >= 3
), points_plus AS (
    SELECT site, x, CAST(NULL AS BIGINT) AS dummy FROM points WHERE site IN (SELECT site FROM eligible)
    UNION ALL
    SELECT site, CAST(NULL AS DOUBLE[]), j FROM eligible, range(1, 4) AS t(j)
), seeds AS (
    SELECT site, list(x ORDER BY id) AS cents FROM (
        SELECT site, id, x, row_number() OVER (PARTITION BY site ORDER BY id) AS rn FROM points
    ) WHERE rn <= 3 AND site IN (SELECT site FROM eligible) GROUP BY site
), fit(site, it, cents, total_shift, stop) AS (
    SELECT site, 0, cents, CAST(NULL AS DOUBLE), false FROM seeds
    UNION ALL
    SELECT site, it + 1, list(c ORDER BY cl), sum(shift), sum(shift) < 0.001 * 0.001 * 3 * 4
    FROM (
        SELECT site, it, cl, c, list_sum([(c[i] - old[i]) * (c[i] - old[i]) FOR i IN range(1, 5)]) AS shift
        FROM (
            SELECT site, any_value(it) AS it, cl, any_value(old) AS old,
                   CASE WHEN max(n) = 0 THEN any_value(old) ELSE list(m ORDER BY i) END AS c
            FROM (
                SELECT site, any_value(it) AS it, cl, r.i, avg(x[r.i]) AS m, count(x) AS n, any_value(cents[cl]) AS old
                FROM (
                    SELECT site, it, cents, x,
                           CASE WHEN x IS NULL THEN dummy ELSE list_position(d, list_min(d)) END AS cl
                    FROM (
                        SELECT f.site, f.it, f.cents, p.x, p.dummy, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 5)]) FOR c IN f.cents] AS d
                        FROM fit f JOIN points_plus p ON p.site = f.site
                        WHERE NOT f.stop AND f.it < 30
                    )
                ) a, range(1, 5) AS r(i)
                GROUP BY site, cl, r.i
            )
            GROUP BY site, cl
        )
    )
    GROUP BY site, it
), final AS (
    SELECT site, it AS iterations, cents, stop AS converged FROM (
        SELECT *, row_number() OVER (PARTITION BY site ORDER BY it DESC) AS rn FROM fit
    ) WHERE rn = 1
), labelled AS (
    SELECT site, list_position(d, list_min(d)) AS cl FROM (
        SELECT p.site, [list_sum([(p.x[i] - c[i]) * (p.x[i] - c[i]) FOR i IN range(1, 5)]) FOR c IN final.cents] AS d FROM points p JOIN final ON p.site = final.site
    )
)
SELECT f.site, CAST(j - 1 AS INTEGER) AS cluster_id, f.cents[j] AS centroid,
       (SELECT count(*) FROM labelled l WHERE l.site = f.site AND l.cl = j) AS size,
       CAST(f.iterations AS INTEGER) AS iterations, f.converged
FROM final f, range(1, 4) AS t(j)
