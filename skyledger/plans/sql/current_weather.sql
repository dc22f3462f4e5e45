-- needs: dds_weather, dds_airport
-- The open version of every airport's weather history.
SELECT w.airport_rk, a.airport_iata_code, w.local_time, w.t, w.p, w.ff, w.ww, w.c, w.vv
FROM dds_weather w LEFT JOIN dds_airport a USING (airport_rk) WHERE w.is_current
