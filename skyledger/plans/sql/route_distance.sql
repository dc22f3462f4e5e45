-- needs: fact, dds_airport
-- Mean distance from each origin to each destination city.
SELECT f.origin_code, a.city_nm AS dest_city, avg(f.distance) AS avg_distance
FROM fact f LEFT JOIN dds_airport a ON f.dest_code = a.airport_iata_code
GROUP BY f.origin_code, a.city_nm
