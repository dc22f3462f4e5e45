-- needs: fact
-- Share within ten minutes, most common delay, interpolated 99th percentile and max per origin.
WITH d AS (SELECT origin_code, dep_delay_min AS v FROM fact WHERE cancelled_flg = 0 AND dep_delay_min IS NOT NULL),
modes AS (
  SELECT origin_code, v AS modal_delay FROM (SELECT origin_code, v, count(*) AS n FROM d GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY origin_code ORDER BY n DESC, v) = 1
)
SELECT g.origin_code AS airport_code, g.flight_count, g.share_0_10, CAST(m.modal_delay AS INTEGER) AS modal_delay, g.p99_delay, g.max_delay
FROM (
  SELECT origin_code, count(*) AS flight_count,
    count(*) FILTER (WHERE v BETWEEN 0 AND 10) / count(*) AS share_0_10,
    CAST(quantile_cont(v, 0.99) AS DOUBLE) AS p99_delay, max(v) AS max_delay
  FROM d GROUP BY origin_code
) g JOIN modes m USING (origin_code)
