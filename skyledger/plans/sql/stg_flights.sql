-- needs: typed_flights
-- Staged flights: one row per natural key, latest delivery (ingested_at, then source_file) wins;
-- rows still tied are compared on their remaining values, larger (non-NULL) first.
SELECT
  carrier_flight_num, flight_dt, sched_dep_tm, actual_dep_tm, actual_arr_tm, origin_code, dest_code,
  carrier_code, tail_num, distance, dep_delay_min, arr_delay_min, carrier_delay_min, weather_delay_min,
  nas_delay_min, security_delay_min, late_aircraft_delay_min, cancelled_flg, cancellation_code,
  TIMESTAMP '2025-01-01 00:00:00' AS processed_dttm,
  CAST(substr(actual_dep_tm, 1, 2) AS INTEGER) * 60 + CAST(substr(actual_dep_tm, 3, 2) AS INTEGER) AS dep_minute,
  CAST(substr(actual_arr_tm, 1, 2) AS INTEGER) * 60 + CAST(substr(actual_arr_tm, 3, 2) AS INTEGER) AS arr_minute
FROM typed_flights
QUALIFY row_number() OVER (
  PARTITION BY carrier_code, carrier_flight_num, flight_dt, origin_code, dest_code
  ORDER BY ingested_at DESC, source_file DESC,
    sched_dep_tm DESC NULLS LAST, actual_dep_tm DESC NULLS LAST, actual_arr_tm DESC NULLS LAST, tail_num DESC NULLS LAST, distance DESC NULLS LAST, dep_delay_min DESC NULLS LAST, arr_delay_min DESC NULLS LAST, carrier_delay_min DESC NULLS LAST, weather_delay_min DESC NULLS LAST, nas_delay_min DESC NULLS LAST, security_delay_min DESC NULLS LAST, late_aircraft_delay_min DESC NULLS LAST, cancelled_flg DESC NULLS LAST, cancellation_code DESC NULLS LAST) = 1
