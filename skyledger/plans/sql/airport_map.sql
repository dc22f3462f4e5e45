-- needs: fact, dds_airport
-- Position, flight count and cancellation rate per origin airport.
SELECT f.origin_code AS airport_code, a.latitude, a.longitude, a.elevation_ft,
  count(*) AS flight_count,
  sum(CASE WHEN f.cancelled_flg = 1 THEN 1 ELSE 0 END) / count(*) AS cancel_rate
FROM fact f LEFT JOIN dds_airport a ON f.origin_code = a.airport_iata_code
GROUP BY f.origin_code, a.latitude, a.longitude, a.elevation_ft
