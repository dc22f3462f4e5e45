-- needs: weather_asof
-- Correlation between cancellation and each weather measure per origin.
WITH m AS (
  SELECT origin_code, CAST(cancelled_flg AS DOUBLE) AS y, 'temperature' AS measure, temperature AS x FROM weather_asof WHERE weather_time IS NOT NULL AND cancelled_flg IN (0, 1)
  UNION ALL SELECT origin_code, cancelled_flg, 'pressure', pressure FROM weather_asof WHERE weather_time IS NOT NULL AND cancelled_flg IN (0, 1)
  UNION ALL SELECT origin_code, cancelled_flg, 'wind_speed', wind_speed FROM weather_asof WHERE weather_time IS NOT NULL AND cancelled_flg IN (0, 1)
  UNION ALL SELECT origin_code, cancelled_flg, 'visibility', visibility FROM weather_asof WHERE weather_time IS NOT NULL AND cancelled_flg IN (0, 1)
)
SELECT origin_code AS airport_code, measure, count(x) AS pair_count,
  CASE WHEN count(x) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(CASE WHEN x IS NOT NULL THEN y END) > 0
       THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(CASE WHEN x IS NOT NULL THEN y END)) END AS corr
FROM m GROUP BY 1, 2
