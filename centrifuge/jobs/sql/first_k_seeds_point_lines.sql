-- The first 12 valid landed points in line_id order, numbered 0..11.
WITH points AS (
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
SELECT CAST(row_number() OVER (ORDER BY line_id) - 1 AS INTEGER) AS cluster_id, line_id, features AS centroid
FROM points ORDER BY line_id LIMIT 12
