-- Per landed file: distinct lines, blank, rejected and valid.
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, file_name, value FROM point_lines
), split AS (
    SELECT *, string_split(value, ',') AS parts,
           length(regexp_replace(value, '^\s+|\s+$', '', 'g')) = 0 AS blank
    FROM lines
), judged AS (
    SELECT file_name, blank,
           (NOT blank AND len(parts) = 5 AND
            list_bool_and([regexp_matches(regexp_replace(parts[i], '^\s+|\s+$', '', 'g'),
                                          '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                           AND isfinite(TRY_CAST(regexp_replace(parts[i], '^\s+|\s+$', '', 'g') AS DOUBLE))
                           FOR i IN range(1, 5)])) AS valid
    FROM split
)
SELECT file_name, count(*) AS lines, CAST(sum(CASE WHEN blank THEN 1 ELSE 0 END) AS BIGINT) AS blank,
       CAST(sum(CASE WHEN NOT blank AND NOT coalesce(valid, false) THEN 1 ELSE 0 END) AS BIGINT) AS rejected,
       CAST(sum(CASE WHEN coalesce(valid, false) THEN 1 ELSE 0 END) AS BIGINT) AS valid
FROM judged GROUP BY file_name
