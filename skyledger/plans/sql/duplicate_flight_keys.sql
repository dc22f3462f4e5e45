-- needs: typed_flights
-- Natural keys delivered more than once, and whether the copies disagree.
SELECT carrier_code, carrier_flight_num, flight_dt, origin_code, dest_code,
  count(*) AS raw_count, count(DISTINCT source_file) AS file_count,
  count(DISTINCT (sched_dep_tm, actual_dep_tm, actual_arr_tm, tail_num, distance, dep_delay_min, arr_delay_min,
    carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min, late_aircraft_delay_min,
    cancelled_flg, cancellation_code)) > 1 AS values_differ
FROM typed_flights
GROUP BY carrier_code, carrier_flight_num, flight_dt, origin_code, dest_code
HAVING count(*) >= 2
