-- needs: fact, top_destinations
-- Correlation of a hub's daily cancellation rate with its origins' flights to it and elsewhere.
WITH decided AS (
  SELECT * FROM fact WHERE cancelled_flg IN (0, 1) AND flight_dt IS NOT NULL
), hub AS (
  SELECT origin_code AS hub_code, flight_dt, avg(cancelled_flg) AS hub_rate FROM decided GROUP BY ALL
), own AS (
  SELECT t.origin_code, t.dest_code AS hub_code, d.flight_dt,
    sum(cancelled_flg) FILTER (d.dest_code IS NOT DISTINCT FROM t.dest_code) / count(*) FILTER (d.dest_code IS NOT DISTINCT FROM t.dest_code) AS there,
    sum(cancelled_flg) FILTER (d.dest_code IS DISTINCT FROM t.dest_code) / count(*) FILTER (d.dest_code IS DISTINCT FROM t.dest_code) AS elsewhere
  FROM top_destinations t JOIN decided d ON d.origin_code = t.origin_code GROUP BY ALL
), days AS (
  SELECT own.origin_code, own.hub_code,
    CASE WHEN there IS NOT NULL THEN hub_rate END AS x1, CASE WHEN hub_rate IS NOT NULL THEN there END AS y1,
    CASE WHEN elsewhere IS NOT NULL THEN hub_rate END AS x2, CASE WHEN hub_rate IS NOT NULL THEN elsewhere END AS y2
  FROM own LEFT JOIN hub ON hub.hub_code = own.hub_code AND hub.flight_dt = own.flight_dt
)
SELECT t.origin_code, t.dest_code AS hub_code,
  count(x1) AS days_to_hub, CASE WHEN min(x1) < max(x1) AND min(y1) < max(y1) THEN corr(x1, y1) END AS corr_to_hub,
  count(x2) AS days_elsewhere, CASE WHEN min(x2) < max(x2) AND min(y2) < max(y2) THEN corr(x2, y2) END AS corr_elsewhere
FROM top_destinations t LEFT JOIN days d ON d.origin_code = t.origin_code AND d.hub_code = t.dest_code
WHERE t.origin_code IS NOT NULL AND t.dest_code IS NOT NULL GROUP BY ALL
