-- Lines and valid lines per comma field count; blank lines count under 0.
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, value FROM point_lines
), split AS (
    SELECT *, string_split(value, ',') AS parts,
           length(regexp_replace(value, '^\s+|\s+$', '', 'g')) = 0 AS blank
    FROM lines
), judged AS (
    SELECT CASE WHEN blank THEN 0 ELSE len(parts) END AS n_fields,
           (NOT blank AND len(parts) = 5 AND
            list_bool_and([regexp_matches(regexp_replace(parts[i], '^\s+|\s+$', '', 'g'),
                                          '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                           AND isfinite(TRY_CAST(regexp_replace(parts[i], '^\s+|\s+$', '', 'g') AS DOUBLE))
                           FOR i IN range(1, 5)])) AS valid
    FROM split
)
SELECT CAST(n_fields AS INTEGER) AS n_fields, count(*) AS lines,
       CAST(sum(CASE WHEN coalesce(valid, false) THEN 1 ELSE 0 END) AS BIGINT) AS valid_lines
FROM judged GROUP BY n_fields
