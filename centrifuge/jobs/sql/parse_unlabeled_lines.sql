-- Valid space-separated lines as three-coordinate points, split at every single space.
WITH lines AS (
    SELECT line_id, string_split(value, ' ') AS parts FROM plain_lines
    WHERE length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0
)
SELECT line_id, [CAST(t AS DOUBLE) FOR t IN parts] AS features
FROM lines
WHERE len(parts) = 3
  AND list_bool_and([regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     AND isfinite(TRY_CAST(t AS DOUBLE)) FOR t IN parts])
