-- needs: fact
-- Late departures after late and after on-time inbound legs of the same aircraft and day, per origin.
WITH legs AS (
  SELECT origin_code, dep_delay_min,
    lag(arr_delay_min) OVER w AS prev_arr,
    lag(CAST(actual_dep_tm AS INTEGER)) OVER w IS NOT NULL AS has_prev
  FROM fact
  WHERE cancelled_flg = 0 AND tail_num IS NOT NULL AND flight_dt IS NOT NULL AND actual_dep_tm IS NOT NULL
  WINDOW w AS (PARTITION BY tail_num, flight_dt
               ORDER BY CAST(actual_dep_tm AS INTEGER), carrier_code, carrier_flight_num, origin_code, dest_code)
), rot AS (
  SELECT * FROM legs WHERE has_prev AND prev_arr IS NOT NULL AND dep_delay_min IS NOT NULL
)
SELECT origin_code AS airport_code, count(*) AS rotation_count,
  count(*) FILTER (WHERE prev_arr >= 15) AS after_late_count,
  CASE WHEN count(*) FILTER (WHERE prev_arr >= 15) > 0
       THEN count(*) FILTER (WHERE prev_arr >= 15 AND dep_delay_min >= 15) / count(*) FILTER (WHERE prev_arr >= 15) END AS late_after_late_share,
  CASE WHEN count(*) FILTER (WHERE prev_arr < 15) > 0
       THEN count(*) FILTER (WHERE prev_arr < 15 AND dep_delay_min >= 15) / count(*) FILTER (WHERE prev_arr < 15) END AS late_after_on_time_share
FROM rot GROUP BY origin_code
