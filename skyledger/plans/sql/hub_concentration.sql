-- needs: fact
-- Share of each origin's flights going to its four busiest destinations.
SELECT origin_code, count(*) AS destination_count, sum(CASE WHEN rank <= 4 THEN share ELSE 0 END) AS top_share
FROM (
  SELECT origin_code, dest_code,
    count(*) / sum(count(*)) OVER (PARTITION BY origin_code) AS share,
    row_number() OVER (PARTITION BY origin_code ORDER BY count(*) DESC, dest_code) AS rank
  FROM fact GROUP BY origin_code, dest_code
) GROUP BY origin_code
