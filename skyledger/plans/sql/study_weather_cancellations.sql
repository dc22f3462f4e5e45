-- needs: stg_flights, dds_airport
-- Weather cancellations at the study airports with the actual and the fallback departure clock.
SELECT f.origin_code AS airport_code, a.airport_nm AS airport_name, a.city_nm AS city, a.airport_rk,
  f.flight_dt, f.weather_delay_min, f.actual_dep_tm, coalesce(f.actual_dep_tm, f.sched_dep_tm) AS any_dep_tm
FROM stg_flights f JOIN dds_airport a ON f.origin_code = a.airport_iata_code
WHERE f.cancelled_flg = 1 AND f.cancellation_code = 'B' AND f.origin_code IN ('AVL', 'FAY', 'BIS', 'GFK')
