-- needs: dds_weather, dds_airport
-- Temperature range and mean per airport with and without snow reported.
SELECT a.airport_iata_code AS airport_code,
  min(CASE WHEN s = 1 THEN t END) AS t_min_snow, max(CASE WHEN s = 1 THEN t END) AS t_max_snow, avg(CASE WHEN s = 1 THEN t END) AS t_avg_snow,
  min(CASE WHEN s = 0 THEN t END) AS t_min_no_snow, max(CASE WHEN s = 0 THEN t END) AS t_max_no_snow, avg(CASE WHEN s = 0 THEN t END) AS t_avg_no_snow
FROM (SELECT airport_rk, t, CASE WHEN upper(ww) LIKE '%SN%' THEN 1 ELSE 0 END AS s FROM dds_weather) w
JOIN dds_airport a USING (airport_rk)
GROUP BY a.airport_iata_code
