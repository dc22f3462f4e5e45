-- needs: fact, dds_airport
-- Flight airport codes the dimension does not know.
SELECT code, role, count(*) AS flight_count, min(flight_dt) AS first_date, max(flight_dt) AS last_date
FROM (
  SELECT origin_code AS code, 'origin' AS role, flight_dt FROM fact
  UNION ALL
  SELECT dest_code AS code, 'dest' AS role, flight_dt FROM fact
) r
WHERE NOT EXISTS (SELECT 1 FROM dds_airport a WHERE a.airport_iata_code = r.code)
GROUP BY code, role
