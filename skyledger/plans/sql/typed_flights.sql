-- Raw flight rows typed and cleaned by the staging rules, one row per raw row.
SELECT
  CAST(CASE WHEN regexp_matches(trim(carrier_flight_num), '^[+-]?\d+(\.0*)?$')
            THEN TRY_CAST(regexp_extract(trim(carrier_flight_num), '^([+-]?\d+)', 1) AS INTEGER) END AS VARCHAR) AS carrier_flight_num,
  CASE WHEN regexp_matches(trim(flight_dt), '^\d{4}-\d{2}-\d{2}$')
         THEN CAST(try_strptime(trim(flight_dt), '%Y-%m-%d') AS DATE)
       WHEN regexp_matches(trim(flight_dt), '^\d{1,2}/\d{1,2}/\d{4}( 12:00:00 AM)?$')
         THEN CAST(try_strptime(regexp_extract(trim(flight_dt), '^(\d{1,2}/\d{1,2}/\d{4})', 1), '%m/%d/%Y') AS DATE)
  END AS flight_dt,
  CASE WHEN regexp_matches(trim(sched_dep_tm), '^\d{1,4}$')
        AND ((CAST(substr(lpad(trim(sched_dep_tm), 4, '0'), 1, 2) AS INTEGER) <= 23 AND CAST(substr(lpad(trim(sched_dep_tm), 4, '0'), 3, 2) AS INTEGER) <= 59)
             OR lpad(trim(sched_dep_tm), 4, '0') = '2400')
       THEN lpad(trim(sched_dep_tm), 4, '0') END AS sched_dep_tm,
  CASE WHEN regexp_matches(trim(actual_dep_tm), '^\d{1,4}$')
        AND ((CAST(substr(lpad(trim(actual_dep_tm), 4, '0'), 1, 2) AS INTEGER) <= 23 AND CAST(substr(lpad(trim(actual_dep_tm), 4, '0'), 3, 2) AS INTEGER) <= 59)
             OR lpad(trim(actual_dep_tm), 4, '0') = '2400')
       THEN lpad(trim(actual_dep_tm), 4, '0') END AS actual_dep_tm,
  CASE WHEN regexp_matches(trim(actual_arr_tm), '^\d{1,4}$')
        AND ((CAST(substr(lpad(trim(actual_arr_tm), 4, '0'), 1, 2) AS INTEGER) <= 23 AND CAST(substr(lpad(trim(actual_arr_tm), 4, '0'), 3, 2) AS INTEGER) <= 59)
             OR lpad(trim(actual_arr_tm), 4, '0') = '2400')
       THEN lpad(trim(actual_arr_tm), 4, '0') END AS actual_arr_tm,
  upper(nullif(trim(origin_code), '')) AS origin_code,
  upper(nullif(trim(dest_code), '')) AS dest_code,
  upper(nullif(trim(carrier_code), '')) AS carrier_code,
  nullif(trim(tail_num), '') AS tail_num,
  CAST(CASE WHEN regexp_matches(trim(distance), '^[+-]?\d+(\.0*)?$')
            THEN TRY_CAST(regexp_extract(trim(distance), '^([+-]?\d+)', 1) AS INTEGER) END AS DOUBLE) AS distance,
  CASE WHEN regexp_matches(trim(dep_delay_min), '^[+-]?\d+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(dep_delay_min), '^([+-]?\d+)', 1) AS INTEGER) END AS dep_delay_min,
  CASE WHEN regexp_matches(trim(arr_delay_min), '^[+-]?\d+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(arr_delay_min), '^([+-]?\d+)', 1) AS INTEGER) END AS arr_delay_min,
  CASE WHEN regexp_matches(trim(carrier_delay_min), '^[+-]?\d+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(carrier_delay_min), '^([+-]?\d+)', 1) AS INTEGER) END AS carrier_delay_min,
  CASE WHEN regexp_matches(trim(weather_delay_min), '^[+-]?\d+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(weather_delay_min), '^([+-]?\d+)', 1) AS INTEGER) END AS weather_delay_min,
  CASE WHEN regexp_matches(trim(nas_delay_min), '^[+-]?\d+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(nas_delay_min), '^([+-]?\d+)', 1) AS INTEGER) END AS nas_delay_min,
  CASE WHEN regexp_matches(trim(security_delay_min), '^[+-]?\d+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(security_delay_min), '^([+-]?\d+)', 1) AS INTEGER) END AS security_delay_min,
  CASE WHEN regexp_matches(trim(late_aircraft_delay_min), '^[+-]?\d+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(late_aircraft_delay_min), '^([+-]?\d+)', 1) AS INTEGER) END AS late_aircraft_delay_min,
  CASE WHEN regexp_matches(trim(cancelled_flg), '^[+-]?\d+(\.0*)?$') THEN TRY_CAST(regexp_extract(trim(cancelled_flg), '^([+-]?\d+)', 1) AS INTEGER) END AS cancelled_flg,
  upper(nullif(trim(cancellation_code), '')) AS cancellation_code,
  ingested_at,
  source_file
FROM flight_records
