-- needs: fact
-- Monthly traffic, cancellation and delay figures per origin airport.
SELECT origin_code AS airport_code, CAST(date_trunc('month', flight_dt) AS DATE) AS month,
  count(*) AS flight_count,
  count(*) FILTER (WHERE cancelled_flg = 1) AS cancel_count,
  count(*) FILTER (WHERE cancelled_flg = 1 AND cancellation_code = 'B') AS weather_cancel_count,
  count(*) FILTER (WHERE cancelled_flg = 1) / count(*) AS cancel_rate,
  avg(CASE WHEN cancelled_flg = 0 THEN dep_delay_min END) AS avg_dep_delay
FROM fact GROUP BY 1, 2
