-- needs: study_weather_cancellations, dds_weather
-- Weather cancellations at the study airports, each once with the report in force at departure.
WITH f AS (
  SELECT *, substr(any_dep_tm, 1, 2) || ':' || substr(any_dep_tm, 3, 2) AS dep_time,
    flight_dt + to_minutes(CAST(substr(any_dep_tm, 1, 2) AS INTEGER) * 60 + CAST(substr(any_dep_tm, 3, 2) AS INTEGER)) AS ts
  FROM study_weather_cancellations
), p AS (
  SELECT f.*, date_trunc('hour', f.ts) AS h, w.t, w.p, w.ff, w.ww, w.c, w.vv
  FROM f LEFT JOIN dds_weather w
    ON w.airport_rk = f.airport_rk AND w.valid_from <= f.ts AND (w.valid_to IS NULL OR f.ts < w.valid_to)
)
SELECT airport_code, airport_name, city, 'Weather' AS cancellation_reason, strftime(flight_dt, '%Y-%m-%d') AS flight_date,
  dep_time, strftime(h, '%H:%M') AS hour_of_day, t AS temperature, p AS pressure, ff AS wind_speed,
  ww AS weather_phenomena, c AS cloud_cover, vv AS visibility, count(*) AS cancellation_count,
  CAST(sum(weather_delay_min) AS BIGINT) AS total_weather_delay_min, sum(weather_delay_min) / count(*) AS avg_delay_per_flight
FROM p
GROUP BY airport_code, airport_name, city, flight_dt, dep_time, h, t, p, ff, ww, c, vv
ORDER BY cancellation_count DESC, flight_date ASC NULLS LAST, hour_of_day ASC NULLS LAST
