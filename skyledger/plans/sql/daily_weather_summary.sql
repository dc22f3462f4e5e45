-- needs: stg_weather
-- Daily weather per station.
SELECT airport_icao_code, CAST(local_time AS DATE) AS obs_date, count(*) AS report_count,
  min(t) AS t_min, max(t) AS t_max, avg(t) AS t_avg,
  CAST(sum(CASE WHEN upper(ww) LIKE '%SN%' THEN 1 ELSE 0 END) AS BIGINT) AS snow_reports,
  max(ff) AS max_wind, min(vv) AS min_visibility
FROM stg_weather GROUP BY 1, 2
