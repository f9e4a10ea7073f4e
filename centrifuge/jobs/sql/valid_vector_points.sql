-- Typed points with exactly sixteen non-null finite features.
SELECT point_id, features, label FROM vector_points
WHERE features IS NOT NULL AND len(features) = 16
  AND list_bool_and([x IS NOT NULL AND isfinite(x) FOR x IN features])
