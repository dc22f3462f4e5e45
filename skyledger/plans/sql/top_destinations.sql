-- needs: fact
-- The four busiest destinations of every origin.
SELECT origin_code, CAST(rank AS INTEGER) AS rank, dest_code, flight_count FROM (
  SELECT origin_code, dest_code, count(*) AS flight_count,
    row_number() OVER (PARTITION BY origin_code ORDER BY count(*) DESC, dest_code) AS rank
  FROM fact GROUP BY origin_code, dest_code
) WHERE rank <= 4
