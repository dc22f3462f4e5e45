-- needs: fact, temperature_by_snow
-- Headline figures of the four study airports.
WITH s(airport_code) AS (VALUES ('AVL'), ('FAY'), ('BIS'), ('GFK')),
t AS (
  SELECT origin_code AS airport_code, count(*) AS flight_count,
    count(*) FILTER (WHERE cancelled_flg = 1) AS cancelled,
    count(*) FILTER (WHERE cancelled_flg = 1 AND cancellation_code = 'B') AS weather
  FROM fact GROUP BY 1
)
SELECT s.airport_code, coalesce(t.flight_count, 0) AS flight_count, t.cancelled / t.flight_count AS cancel_rate,
  CASE WHEN t.cancelled > 0 THEN t.weather / t.cancelled END AS weather_share,
  b.t_avg_snow, b.t_avg_no_snow
FROM s LEFT JOIN t USING (airport_code) LEFT JOIN temperature_by_snow b USING (airport_code)
