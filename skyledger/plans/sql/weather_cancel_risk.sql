-- needs: weather_asof
-- Cancellation rate per origin under snow and cold, from the weather in force.
SELECT origin_code AS airport_code,
  CASE WHEN upper(weather_phenomena) LIKE '%SN%' THEN 1 ELSE 0 END AS snow_flg,
  CASE WHEN temperature < -7 THEN 1 WHEN temperature IS NOT NULL THEN 0 END AS cold_flg,
  count(*) AS flight_count, avg(cancelled_flg) AS cancel_rate
FROM weather_asof WHERE weather_time IS NOT NULL AND cancelled_flg IN (0, 1)
GROUP BY 1, 2, 3
