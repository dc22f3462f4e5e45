-- needs: fact
-- Arrival delays per route of completed flights: mean, interpolated 90th percentile, share 15+ minutes late.
SELECT origin_code, dest_code, count(*) AS flight_count, avg(arr_delay_min) AS avg_arr_delay,
  CAST(quantile_cont(arr_delay_min, 0.9) AS DOUBLE) AS p90_arr_delay,
  count(*) FILTER (WHERE arr_delay_min >= 15) / count(*) AS late_share
FROM fact WHERE cancelled_flg = 0 AND arr_delay_min IS NOT NULL
GROUP BY origin_code, dest_code
