-- Non-blank landed lines that are not valid labelled points, one per line_id, with the reason.
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, file_name, line_no, value FROM point_lines
), split AS (
    SELECT *, string_split(value, ',') AS parts,
           length(regexp_replace(value, '^\s+|\s+$', '', 'g')) = 0 AS blank
    FROM lines
), fields AS (
    SELECT *, [regexp_replace(parts[i], '^\s+|\s+$', '', 'g') FOR i IN range(1, 5)] AS nums FROM split
), problems AS (
    SELECT *, [CASE
                 WHEN regexp_matches(t, '^[+-]?(nan|inf|infinity)$', 'i') THEN 'not_finite'
                 WHEN NOT regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'not_a_number'
                 WHEN TRY_CAST(t AS DOUBLE) IS NULL OR NOT isfinite(TRY_CAST(t AS DOUBLE)) THEN 'not_finite'
               END FOR t IN nums] AS p
    FROM fields
)
SELECT line_id, file_name, line_no, value,
       CASE WHEN len(parts) <> 5 THEN 'field_count' ELSE coalesce(p[1], p[2], p[3], p[4]) END AS reason
FROM problems
WHERE NOT blank AND (len(parts) <> 5 OR coalesce(p[1], p[2], p[3], p[4]) IS NOT NULL)
