-- needs: dds_weather
-- Compact history: a version per airport only when the reported values change (NULL equals NULL).
WITH o AS (
  SELECT airport_rk, local_time, t, p, ff, ww, c, vv,
    lag((t, p, ff, ww, c, vv)) OVER (PARTITION BY airport_rk ORDER BY local_time) AS prev,
    row_number() OVER (PARTITION BY airport_rk ORDER BY local_time) AS n
  FROM dds_weather
), v AS (
  SELECT airport_rk, local_time, t, p, ff, ww, c, vv FROM o
  WHERE n = 1 OR (t, p, ff, ww, c, vv) IS DISTINCT FROM prev
)
SELECT *, local_time AS valid_from,
  lead(local_time) OVER (PARTITION BY airport_rk ORDER BY local_time) AS valid_to,
  lead(local_time) OVER (PARTITION BY airport_rk ORDER BY local_time) IS NULL AS is_current
FROM v
