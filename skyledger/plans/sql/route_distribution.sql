-- needs: fact
-- Flights per route and the route's share of its origin's flights.
SELECT origin_code, dest_code, count(*) AS flight_count,
  count(*) / sum(count(*)) OVER (PARTITION BY origin_code) AS share
FROM fact GROUP BY origin_code, dest_code
