-- needs: route_distance
-- The ten routes with the greatest mean distance.
SELECT CAST(row_number() OVER (ORDER BY avg_distance DESC, origin_code, dest_city NULLS LAST) AS INTEGER) AS rank,
  origin_code, dest_city, avg_distance
FROM route_distance WHERE avg_distance IS NOT NULL
ORDER BY rank LIMIT 10
