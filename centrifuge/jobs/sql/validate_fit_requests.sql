-- Each run request checked in order: input, k, stop rule, empty policy, dim, cap, tolerance, feature columns.
WITH runs AS (
    SELECT *, lower(regexp_replace(stop_rule, '^\s+|\s+$', '', 'g')) AS stop_rule_norm,
           lower(regexp_replace(empty_policy, '^\s+|\s+$', '', 'g')) AS policy,
           CASE WHEN feature_cols IS NULL THEN ['outer_len', 'outer_wid', 'inner_len', 'inner_wid']
                ELSE [regexp_replace(c, '^\s+|\s+$', '', 'g') FOR c IN string_split(feature_cols, ',')] END AS cols
    FROM fit_runs
), widths AS (
    SELECT *, CASE input_table WHEN 'point_lines' THEN 4 WHEN 'plain_lines' THEN 3 WHEN 'vector_points' THEN 16
                               WHEN 'embeddings' THEN 64 WHEN 'specimens' THEN len(cols) END AS width
    FROM runs
), judged AS (
    SELECT run_id, stop_rule_norm,
           CASE WHEN input_table IS NULL OR input_table NOT IN ('point_lines', 'plain_lines', 'vector_points', 'specimens', 'embeddings') THEN 'unknown input_table'
                WHEN k IS NULL OR k < 1 THEN 'k must be at least 1'
                WHEN stop_rule_norm IS NULL OR stop_rule_norm NOT IN ('absolute', 'variance') THEN 'unknown stop_rule'
                WHEN policy IS NULL OR policy NOT IN ('keep', 'drop', 'relocate') THEN 'unknown empty_policy'
                WHEN dim IS NOT NULL AND (dim < 1 OR dim > width) THEN 'dim outside 1..input width'
                WHEN max_iter IS NOT NULL AND max_iter < 1 THEN 'max_iter must be at least 1'
                WHEN tol IS NOT NULL AND NOT tol > 0 THEN 'tol must be positive'
                WHEN input_table = 'specimens' AND NOT list_bool_and([c IN ('outer_len', 'outer_wid', 'inner_len', 'inner_wid') FOR c IN cols]) THEN 'feature_cols must name measure columns'
           END AS reason
    FROM widths
)
SELECT run_id, reason IS NULL AS valid, stop_rule_norm, reason FROM judged
