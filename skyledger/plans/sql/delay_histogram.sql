-- needs: fact
-- Departure delays of completed flights in five-minute bins per origin.
SELECT origin_code AS airport_code, CAST(floor(dep_delay_min / 5) * 5 AS INTEGER) AS bin_start, count(*) AS flight_count
FROM fact WHERE cancelled_flg = 0 AND dep_delay_min IS NOT NULL
GROUP BY 1, 2
