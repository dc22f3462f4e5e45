-- needs: stg_weather
-- Hours each station covered and missed between its first and last report.
SELECT airport_icao_code, min(h) AS first_hour, max(h) AS last_hour, count(DISTINCT h) AS hours_covered,
  CAST(date_diff('hour', min(h), max(h)) + 1 - count(DISTINCT h) AS BIGINT) AS missing_hours,
  count(*) AS report_count
FROM (SELECT airport_icao_code, date_trunc('hour', local_time) AS h FROM stg_weather)
GROUP BY airport_icao_code
