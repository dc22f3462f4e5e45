-- needs: traffic_groups, dds_airport
-- Traffic per airport and real local hour, overnight arrivals on the next day.
WITH dep AS (SELECT * FROM traffic_groups WHERE side = 'dep'),
arr AS (SELECT * FROM traffic_groups WHERE side = 'arr' AND rolled),
b AS (
  SELECT coalesce(dep.code, arr.code) AS airport_code, coalesce(dep.h, arr.h) AS h,
    coalesce(dep.n, 0) AS departure_count, coalesce(arr.n, 0) AS arrival_count, dep.d AS avg_dep_delay, arr.d AS avg_arr_delay
  FROM dep FULL OUTER JOIN arr ON dep.code = arr.code AND dep.h = arr.h
)
SELECT b.airport_code, a.airport_nm AS airport_name, a.city_nm AS city, a.country_iso_code AS country,
  strftime(b.h, '%Y-%m-%d') AS hour_display, b.departure_count, b.arrival_count,
  b.departure_count + b.arrival_count AS total_operations, b.avg_dep_delay, b.avg_arr_delay, b.h AS hour_local
FROM b LEFT JOIN dds_airport a ON a.airport_iata_code = b.airport_code
ORDER BY total_operations DESC, hour_display ASC NULLS LAST, b.airport_code, hour_local ASC NULLS LAST
