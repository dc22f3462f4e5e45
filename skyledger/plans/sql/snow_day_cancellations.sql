-- needs: fact, dds_airport, dds_weather
-- Flights and cancellations per origin on snow days, other days and unknown days.
WITH days AS (
  SELECT airport_rk, CAST(local_time AS DATE) AS d, max(CASE WHEN upper(ww) LIKE '%SN%' THEN 1 ELSE 0 END) AS is_snow
  FROM dds_weather GROUP BY 1, 2
)
SELECT f.origin_code AS airport_code,
  CASE WHEN s.is_snow = 1 THEN 'snow' WHEN s.is_snow = 0 THEN 'no_snow' ELSE 'unknown' END AS day_kind,
  count(*) AS flight_count, count(*) FILTER (WHERE f.cancelled_flg = 1) AS cancel_count,
  count(*) FILTER (WHERE f.cancelled_flg = 1) / count(*) AS cancel_rate
FROM fact f LEFT JOIN dds_airport a ON f.origin_code = a.airport_iata_code
LEFT JOIN days s ON s.airport_rk = a.airport_rk AND s.d = f.flight_dt
WHERE f.cancelled_flg IN (0, 1)
GROUP BY 1, 2
