-- needs: dds_weather, dds_airport
-- The weather version in force at 2024-01-15 12:00 for every airport.
SELECT w.airport_rk, a.airport_iata_code, w.local_time, w.t, w.p, w.ff, w.ww, w.c, w.vv, TIMESTAMP '2024-01-15 12:00:00' AS as_of
FROM dds_weather w LEFT JOIN dds_airport a USING (airport_rk)
WHERE w.valid_from <= TIMESTAMP '2024-01-15 12:00:00' AND (w.valid_to IS NULL OR w.valid_to > TIMESTAMP '2024-01-15 12:00:00')
