-- needs: fact
-- For every route, the airports out of reach of its origin once all routes of the destination are gone.
WITH routes AS (
  SELECT origin_code AS a, dest_code AS b, count(*) AS flight_count FROM fact
  WHERE cancelled_flg = 0 AND origin_code <> dest_code GROUP BY ALL
), reach AS (
  SELECT a, b FROM routes
  UNION SELECT r.a, s.b FROM routes r JOIN routes s ON r.b = s.a WHERE r.a <> s.b
), left_over AS (
  SELECT h.a, h.b AS hub, x.b FROM routes h JOIN routes x ON x.a = h.a AND x.b <> h.b
  UNION SELECT h.a, h.b, y.b FROM routes h JOIN routes x ON x.a = h.a AND x.b <> h.b JOIN routes y ON y.a = x.b AND y.b NOT IN (h.a, h.b)
)
SELECT a AS origin_code, b AS hub_code, flight_count, reachable_count,
  reachable_count - 1 - left_count AS lost_count, (reachable_count - 1 - left_count) / reachable_count AS lost_share
FROM (
  SELECT r.*, (SELECT count(*) FROM reach x WHERE x.a = r.a) AS reachable_count,
    (SELECT count(*) FROM left_over l WHERE l.a = r.a AND l.hub = r.b) AS left_count
  FROM routes r
)
