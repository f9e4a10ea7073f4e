-- The first eight features of each valid typed point.
SELECT point_id, features[1:8] AS features FROM vector_points
WHERE features IS NOT NULL AND len(features) = 16
  AND list_bool_and([x IS NOT NULL AND isfinite(x) FOR x IN features])
