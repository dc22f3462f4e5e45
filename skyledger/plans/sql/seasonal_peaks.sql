-- needs: fact
-- Months and seasons ranked by cancellations per origin airport.
WITH c AS (SELECT origin_code, flight_dt FROM fact WHERE cancelled_flg = 1 AND flight_dt IS NOT NULL),
p AS (
  SELECT origin_code AS airport_code, 'month' AS period_type, strftime(flight_dt, '%Y-%m') AS period, count(*) AS cancel_count
  FROM c GROUP BY 1, 2, 3
  UNION ALL
  SELECT origin_code, 'season',
    CASE WHEN month(flight_dt) IN (12, 1, 2) THEN 'winter' WHEN month(flight_dt) IN (3, 4, 5) THEN 'spring'
         WHEN month(flight_dt) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END, count(*)
  FROM c GROUP BY 1, 2, 3
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY airport_code, period_type ORDER BY cancel_count DESC) AS INTEGER) AS rank FROM p
