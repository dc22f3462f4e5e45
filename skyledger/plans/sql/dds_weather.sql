-- needs: stg_weather, dds_airport
-- Weather history: observations keyed by airport, each valid until the next one of its airport.
SELECT a.airport_rk, w.local_time, w.t, w.p, w.ff, w.ww, w.c, w.vv,
  w.local_time AS valid_from,
  lead(w.local_time) OVER (PARTITION BY a.airport_rk ORDER BY w.local_time) AS valid_to,
  lead(w.local_time) OVER (PARTITION BY a.airport_rk ORDER BY w.local_time) IS NULL AS is_current
FROM stg_weather w JOIN dds_airport a ON w.airport_icao_code = a.airport_icao_code
