-- needs: fact
-- Cancellations per calendar month and origin airport.
SELECT CAST(date_trunc('month', flight_dt) AS DATE) AS month, origin_code AS airport_code, count(*) AS cancel_count
FROM fact WHERE cancelled_flg = 1
GROUP BY 1, 2
