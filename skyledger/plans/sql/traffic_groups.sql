-- needs: stg_flights
-- Departure and arrival groups of completed flights per airport and floored local hour.
WITH done AS (
  SELECT origin_code, dest_code, dep_delay_min, arr_delay_min,
    flight_dt + to_minutes(dep_minute) AS dep_ts,
    flight_dt + to_minutes(arr_minute) AS arr_ts,
    flight_dt + to_minutes(arr_minute)
      + CASE WHEN CAST(actual_arr_tm AS INTEGER) < CAST(actual_dep_tm AS INTEGER) THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS arr_ts_rolled
  FROM stg_flights WHERE cancelled_flg = 0
)
SELECT 'dep' AS side, FALSE AS rolled, origin_code AS code, date_trunc('hour', dep_ts) AS h, count(*) AS n, avg(dep_delay_min) AS d FROM done GROUP BY 3, 4
UNION ALL
SELECT 'arr', FALSE, dest_code, date_trunc('hour', arr_ts), count(*), avg(arr_delay_min) FROM done GROUP BY 3, 4
UNION ALL
SELECT 'arr', TRUE, dest_code, date_trunc('hour', arr_ts_rolled), count(*), avg(arr_delay_min) FROM done GROUP BY 3, 4
