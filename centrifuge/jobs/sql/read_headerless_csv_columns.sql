-- Type inferred for each of the five positional columns of the non-blank landed lines, and its non-null count.
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, value FROM point_lines
), cols AS (
    SELECT string_split(value, ',') AS parts FROM lines
    WHERE length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0
), cells AS (
    SELECT i - 1 AS position, CASE WHEN length(parts[i]) > 0 THEN parts[i] END AS cell
    FROM cols, range(1, 6) AS r(i)
)
SELECT '_c' || position AS name, CAST(position AS INTEGER) AS position,
       CASE WHEN coalesce(bool_and(CASE WHEN cell IS NOT NULL THEN
              regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              OR regexp_matches(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '^[+-]?(NaN|Infinity)$') END), true)
            THEN 'double' ELSE 'string' END AS type,
       count(cell) AS non_null
FROM cells GROUP BY position
