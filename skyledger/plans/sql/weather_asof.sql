-- needs: fact, dds_airport, dds_weather
-- Every flight once with the origin report in force at its actual (else scheduled) departure.
WITH f AS (
  SELECT f.*, a.airport_rk AS origin_rk,
    f.flight_dt + to_minutes(CAST(substr(coalesce(f.actual_dep_tm, f.sched_dep_tm), 1, 2) AS INTEGER) * 60
                             + CAST(substr(coalesce(f.actual_dep_tm, f.sched_dep_tm), 3, 2) AS INTEGER)) AS match_ts
  FROM fact f LEFT JOIN dds_airport a ON f.origin_code = a.airport_iata_code
)
SELECT f.*, w.local_time AS weather_time, w.t AS temperature, w.p AS pressure, w.ff AS wind_speed,
  w.ww AS weather_phenomena, w.c AS cloud_cover, w.vv AS visibility
FROM f LEFT JOIN dds_weather w
  ON w.airport_rk = f.origin_rk AND w.valid_from <= f.match_ts AND (w.valid_to IS NULL OR f.match_ts < w.valid_to)
